-- All open rejected scans, decoded, newest first.
SELECT e.exception_id, e.occurred_at_utc, e.exception_type, e.attempted_action, e.raw_tag, e.message,
    o.display_name AS operator_name, s.station_code, l.location_code, e.resolved_at_utc, e.resolved_by
FROM scan_exceptions e
LEFT JOIN operators o ON o.operator_id = e.operator_id
LEFT JOIN stations s ON s.station_id = e.station_id
LEFT JOIN locations l ON l.location_id = e.location_id
WHERE e.resolved_at_utc IS NULL
ORDER BY e.occurred_at_utc DESC, e.exception_id DESC
