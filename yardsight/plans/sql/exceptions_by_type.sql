-- Rejected scans per exception type with open counts.
SELECT exception_type, count(*) AS exceptions, count(*) FILTER (WHERE resolved_at_utc IS NULL) AS open_exceptions
FROM scan_exceptions GROUP BY exception_type
