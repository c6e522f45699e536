-- Scan-exception report for business day 2025-03-10 in Central time (24 hours from local midnight).
SELECT e.exception_id,
    date_trunc('second', timezone('America/Chicago', e.occurred_at_utc) + INTERVAL 500 MILLISECOND) AS occurred_local,
    e.exception_type, e.attempted_action, e.raw_tag, e.message, o.display_name AS operator_name,
    s.station_code, l.location_code,
    CASE WHEN e.resolved_at_utc IS NULL THEN 'Open' ELSE 'Resolved' END AS resolution_status
FROM scan_exceptions e
LEFT JOIN operators o ON o.operator_id = e.operator_id
LEFT JOIN stations s ON s.station_id = e.station_id
LEFT JOIN locations l ON l.location_id = e.location_id
WHERE e.occurred_at_utc >= timezone('America/Chicago', TIMESTAMP '2025-03-10 00:00:00')
  AND e.occurred_at_utc < timezone('America/Chicago', TIMESTAMP '2025-03-10 00:00:00') + INTERVAL 24 HOUR
