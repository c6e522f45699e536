-- Units in the yard idle for 30+ days as of 2025-07-08 00:00 UTC, all sites.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev, max(scanned_at_utc) AS last_moved_at_utc
    FROM ev GROUP BY item_id
),
y AS (
    SELECT u.*, s.last_ev.l AS location_id, s.last_moved_at_utc,
        CAST(date_diff('hour', timezone('UTC', s.last_moved_at_utc), TIMESTAMP '2025-07-08 00:00:00') // 24 AS INTEGER) AS days
    FROM tagged_units u JOIN st s ON s.item_id = u.item_id
    WHERE s.last_ev.t IN ('Receive','CheckIn','Move','Deliver')
)
SELECT l.site_code, l.location_code, l.name AS location_name, y.tag_id, p.product_code, p.category,
    p.description, y.heat_number, y.pieces, CAST(round(y.weight_lbs / 2000, 2) AS DECIMAL(12,2)) AS weight_tons,
    date_trunc('second', timezone(CASE l.time_zone_id
            WHEN 'Central Standard Time' THEN 'America/Chicago'
            WHEN 'Mountain Standard Time' THEN 'America/Denver'
            WHEN 'Eastern Standard Time' THEN 'America/New_York'
            WHEN 'W. Europe Standard Time' THEN 'Europe/Berlin'
            WHEN 'AUS Eastern Standard Time' THEN 'Australia/Sydney' END,
            y.last_moved_at_utc) + INTERVAL 500 MILLISECOND) AS last_moved_local,
    y.days AS days_since_last_move,
    CASE WHEN y.days >= 60 THEN 'Critical' ELSE 'Overdue' END AS severity
FROM y LEFT JOIN products p ON p.product_id = y.product_id
LEFT JOIN locations l ON l.location_id = y.location_id
WHERE y.days >= 30
