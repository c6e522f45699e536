-- Rejected scans over (accepted movements + rejected scans) per date.
WITH ev AS (
    SELECT DISTINCT e.event_id, e.item_id, e.event_type, e.from_location_id, e.to_location_id, e.scanned_at_utc
    FROM scan_events e JOIN tagged_units u ON u.item_id = e.item_id
    JOIN products p ON p.product_id = u.product_id
),
sides AS (
    SELECT ev.*, 'Out' AS direction, from_location_id AS location_id FROM ev
    UNION ALL SELECT ev.*, 'In', to_location_id FROM ev
),
located AS (
    SELECT s.*, CAST(timezone(CASE l.time_zone_id
            WHEN 'Central Standard Time' THEN 'America/Chicago'
            WHEN 'Mountain Standard Time' THEN 'America/Denver'
            WHEN 'Eastern Standard Time' THEN 'America/New_York'
            WHEN 'W. Europe Standard Time' THEN 'Europe/Berlin'
            WHEN 'AUS Eastern Standard Time' THEN 'Australia/Sydney' END, s.scanned_at_utc) AS DATE) AS business_date
    FROM sides s JOIN locations l ON l.location_id = s.location_id
),
sc AS (
    SELECT business_date AS date, count(*) FILTER (WHERE (direction = 'In' AND event_type IN ('Receive','CheckIn','Move','Deliver'))
                                                OR (direction = 'Out' AND event_type IN ('CheckOut','LoadTruck'))) AS scans
    FROM located GROUP BY 1
),
ex AS (
    SELECT CAST(timezone('America/Chicago', occurred_at_utc) AS DATE) AS date, count(*) AS exceptions
    FROM scan_exceptions GROUP BY 1
)
SELECT coalesce(sc.date, ex.date) AS date, sc.scans, ex.exceptions,
    CASE WHEN ex.exceptions IS NOT NULL THEN ex.exceptions / CAST(coalesce(sc.scans, 0) + ex.exceptions AS DOUBLE) END AS exception_rate
FROM sc FULL OUTER JOIN ex ON sc.date = ex.date
