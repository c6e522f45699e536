-- Calendar for 2025 plus the span of the scan log's business dates.
WITH ev AS (SELECT DISTINCT event_id, from_location_id, to_location_id, scanned_at_utc FROM scan_events),
sides AS (
    SELECT scanned_at_utc, from_location_id AS location_id FROM ev
    UNION ALL SELECT scanned_at_utc, to_location_id FROM ev
),
bd AS (
    SELECT min(d) lo, max(d) hi FROM (
        SELECT CAST(timezone(CASE l.time_zone_id
            WHEN 'Central Standard Time' THEN 'America/Chicago'
            WHEN 'Mountain Standard Time' THEN 'America/Denver'
            WHEN 'Eastern Standard Time' THEN 'America/New_York'
            WHEN 'W. Europe Standard Time' THEN 'Europe/Berlin'
            WHEN 'AUS Eastern Standard Time' THEN 'Australia/Sydney' END, s.scanned_at_utc) AS DATE) AS d
        FROM sides s JOIN locations l ON l.location_id = s.location_id)
),
days AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
    UNION
    SELECT CAST(d AS DATE) FROM bd, range(bd.lo, bd.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d) WHERE bd.lo IS NOT NULL
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, year(date) AS year, quarter(date) AS quarter,
    month(date) AS month, strftime(date, '%B') AS month_name, strftime(date, '%Y-%m') AS year_month,
    weekofyear(date) AS iso_week, isodow(date) AS day_of_week, strftime(date, '%A') AS day_name,
    isodow(date) IN (6, 7) AS is_weekend
FROM days
