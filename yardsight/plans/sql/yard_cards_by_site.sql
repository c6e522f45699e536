-- Yard headline figures per site as of 2025-07-08 00:00 UTC.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev,
           max(scanned_at_utc) AS last_moved_at_utc
    FROM ev GROUP BY item_id
),
u AS (
    SELECT l.site_code, CAST(round(t.weight_lbs / 2000, 3) AS DECIMAL(12,3)) AS tons,
        date_diff('hour', timezone('UTC', s.last_moved_at_utc), TIMESTAMP '2025-07-08 00:00:00') // 24 AS days
    FROM tagged_units t JOIN st s ON s.item_id = t.item_id
    JOIN locations l ON l.location_id = s.last_ev.l
    WHERE s.last_ev.t IN ('Receive','CheckIn','Move','Deliver')
),
a AS (
    SELECT site_code, count(*) AS items_in_yard, CAST(sum(tons) AS DECIMAL(22,3)) AS tons_on_hand,
        count(*) FILTER (WHERE days >= 30) AS items_overdue_30d, avg(CAST(days AS DOUBLE)) AS avg_days_since_move
    FROM u GROUP BY site_code
),
c AS (SELECT site_code, CAST(sum(capacity_tons) AS DECIMAL(19,2)) AS capacity_tons FROM locations GROUP BY site_code),
x AS (
    SELECT l.site_code, count(*) AS open_exceptions
    FROM scan_exceptions e JOIN locations l ON l.location_id = e.location_id
    WHERE e.resolved_at_utc IS NULL GROUP BY l.site_code
)
SELECT c.site_code, coalesce(a.items_in_yard, 0) AS items_in_yard, a.tons_on_hand, c.capacity_tons,
    CASE WHEN c.capacity_tons <> 0 THEN CAST(a.tons_on_hand AS DOUBLE) / CAST(c.capacity_tons AS DOUBLE) END AS utilization,
    coalesce(a.items_overdue_30d, 0) AS items_overdue_30d, a.avg_days_since_move,
    coalesce(x.open_exceptions, 0) AS open_exceptions
FROM c LEFT JOIN a USING (site_code) LEFT JOIN x USING (site_code)
