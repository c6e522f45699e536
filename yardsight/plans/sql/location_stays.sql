-- Stays: each event at a known location until the unit's next event in scan order.
WITH ev AS (SELECT DISTINCT event_id, item_id, to_location_id, scanned_at_utc FROM scan_events),
o AS (
    SELECT *, lead(scanned_at_utc) OVER (PARTITION BY item_id ORDER BY scanned_at_utc, event_id) AS departed_at_utc
    FROM ev
)
SELECT o.event_id, o.item_id, o.to_location_id AS location_id,
    o.scanned_at_utc AS arrived_at_utc, o.departed_at_utc,
    o.departed_at_utc IS NULL AS is_open,
    CAST(round(CAST(date_diff('minute', o.scanned_at_utc,
        coalesce(o.departed_at_utc, TIMESTAMPTZ '2025-07-08 00:00:00+00')) AS DECIMAL(20,0)) / 60, 2) AS DECIMAL(10,2)) AS dwell_hours,
    CAST(strftime(CAST(timezone(CASE l.time_zone_id
            WHEN 'Central Standard Time' THEN 'America/Chicago'
            WHEN 'Mountain Standard Time' THEN 'America/Denver'
            WHEN 'Eastern Standard Time' THEN 'America/New_York'
            WHEN 'W. Europe Standard Time' THEN 'Europe/Berlin'
            WHEN 'AUS Eastern Standard Time' THEN 'Australia/Sydney' END,
            o.scanned_at_utc) AS DATE), '%Y%m%d') AS INTEGER) AS arrival_date_key
FROM o JOIN locations l ON l.location_id = o.to_location_id
