-- Mean closed-stay dwell hours at dock, bay, staging and quarantine locations.
WITH ev AS (SELECT DISTINCT event_id, item_id, to_location_id, scanned_at_utc FROM scan_events),
o AS (SELECT *, lead(scanned_at_utc) OVER (PARTITION BY item_id ORDER BY scanned_at_utc, event_id) AS departed_at_utc FROM ev)
SELECT l.location_id, l.location_code,
    avg(CAST(CAST(round(CAST(date_diff('minute', o.scanned_at_utc, o.departed_at_utc) AS DECIMAL(20,0)) / 60, 2) AS DECIMAL(10,2)) AS DOUBLE)) AS process_dwell_hours
FROM o JOIN locations l ON l.location_id = o.to_location_id
WHERE o.departed_at_utc IS NOT NULL AND l.location_type IN ('Dock','Bay','Staging','Quarantine')
GROUP BY l.location_id, l.location_code
