-- Rejected scans per type in the 24 hours up to 2025-05-15 12:00 UTC.
SELECT exception_type, count(*) AS exceptions
FROM scan_exceptions
WHERE occurred_at_utc >= TIMESTAMPTZ '2025-05-14 12:00:00+00' AND occurred_at_utc <= TIMESTAMPTZ '2025-05-15 12:00:00+00'
GROUP BY exception_type
