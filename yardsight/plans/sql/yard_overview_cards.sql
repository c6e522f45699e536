-- Yard headline figures as of 2025-07-08 00:00 UTC.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev,
           max(scanned_at_utc) AS last_moved_at_utc
    FROM ev GROUP BY item_id
),
u AS (
    SELECT CASE WHEN s.last_ev.t IN ('Receive','CheckIn','Move','Deliver') THEN 'InYard'
                WHEN s.last_ev.t = 'CheckOut' THEN 'CheckedOut' WHEN s.last_ev.t = 'LoadTruck' THEN 'InTransit' END AS status,
        CAST(round(t.weight_lbs / 2000, 3) AS DECIMAL(12,3)) AS tons,
        date_diff('hour', timezone('UTC', s.last_moved_at_utc), TIMESTAMP '2025-07-08 00:00:00') // 24 AS days
    FROM tagged_units t JOIN st s ON s.item_id = t.item_id
),
a AS (
    SELECT count(*) FILTER (WHERE status = 'InYard') AS items_in_yard,
        CAST(sum(tons) FILTER (WHERE status = 'InYard') AS DECIMAL(22,3)) AS tons_on_hand,
        count(*) FILTER (WHERE status = 'InYard' AND days >= 30) AS items_overdue_30d,
        avg(CAST(days AS DOUBLE)) FILTER (WHERE status = 'InYard') AS avg_days_since_move,
        count(*) FILTER (WHERE status = 'InTransit') AS items_in_transit
    FROM u
),
c AS (SELECT CAST(sum(capacity_tons) AS DECIMAL(19,2)) AS capacity_tons FROM locations),
x AS (SELECT count(*) FILTER (WHERE resolved_at_utc IS NULL) AS open_exceptions FROM scan_exceptions)
SELECT items_in_yard, tons_on_hand, capacity_tons,
    CASE WHEN capacity_tons <> 0 THEN CAST(tons_on_hand AS DOUBLE) / CAST(capacity_tons AS DOUBLE) END AS utilization,
    items_overdue_30d, avg_days_since_move, items_in_transit, open_exceptions
FROM a, c, x
