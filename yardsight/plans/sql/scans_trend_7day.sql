-- Scans per day between the first and last roll-up day, with the trailing 7-day mean.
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
daily AS (
    SELECT business_date, count(*) FILTER (WHERE (direction = 'In' AND event_type IN ('Receive','CheckIn','Move','Deliver'))
                                           OR (direction = 'Out' AND event_type IN ('CheckOut','LoadTruck'))) AS scans
    FROM located GROUP BY 1
),
days AS (
    SELECT CAST(d AS DATE) AS business_date
    FROM (SELECT min(business_date) lo, max(business_date) hi FROM daily) b,
         range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
s AS (SELECT d.business_date, daily.scans FROM days d LEFT JOIN daily USING (business_date))
SELECT business_date, scans,
    avg(CAST(scans AS DOUBLE)) OVER (ORDER BY business_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS scans_7day_avg
FROM s
