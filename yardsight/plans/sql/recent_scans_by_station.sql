-- The 50 newest accepted scans over all stations.
SELECT DISTINCT event_id, item_id, event_type, to_location_id, scanned_at_utc
FROM scan_events ORDER BY event_id DESC LIMIT 50
