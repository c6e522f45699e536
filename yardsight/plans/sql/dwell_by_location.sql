-- Units waiting, mean and exact inclusive P90 of closed stays per location.
WITH ev AS (SELECT DISTINCT event_id, item_id, to_location_id, scanned_at_utc FROM scan_events),
o AS (
    SELECT *, lead(scanned_at_utc) OVER (PARTITION BY item_id ORDER BY scanned_at_utc, event_id) AS departed_at_utc
    FROM ev
),
s AS (
    SELECT o.to_location_id AS location_id, o.departed_at_utc IS NULL AS is_open,
        CAST(round(CAST(date_diff('minute', o.scanned_at_utc,
            coalesce(o.departed_at_utc, TIMESTAMPTZ '2025-07-08 00:00:00+00')) AS DECIMAL(20,0)) / 60, 2) AS DECIMAL(10,2)) AS dwell_hours
    FROM o JOIN locations l ON l.location_id = o.to_location_id
)
SELECT s.location_id, l.location_code, l.location_type,
    count(*) FILTER (WHERE is_open) AS items_waiting,
    avg(CAST(dwell_hours AS DOUBLE)) FILTER (WHERE NOT is_open) AS avg_dwell_hours,
    quantile_cont(CAST(dwell_hours AS DOUBLE), 0.9) FILTER (WHERE NOT is_open) AS p90_dwell_hours
FROM s JOIN locations l ON l.location_id = s.location_id
GROUP BY s.location_id, l.location_code, l.location_type
