-- Header of the throughput report for 2025-02-01 .. 2025-04-30.
WITH ev AS (
    SELECT DISTINCT e.event_id, e.item_id, e.event_type, e.from_location_id, e.to_location_id, e.weight_lbs,
           e.scanned_at_utc, p.category AS product_category
    FROM scan_events e JOIN tagged_units u ON u.item_id = e.item_id JOIN products p ON p.product_id = u.product_id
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
cells AS (
    SELECT business_date,
        count(*) FILTER (WHERE (direction = 'In' AND event_type IN ('Receive','CheckIn','Move','Deliver'))
                            OR (direction = 'Out' AND event_type IN ('CheckOut','LoadTruck'))) AS scans,
        CAST(round(sum(CASE WHEN direction = 'In' THEN weight_lbs ELSE 0 END) / 2000, 3) AS DECIMAL(12,3)) AS it,
        CAST(round(sum(CASE WHEN direction = 'Out' THEN weight_lbs ELSE 0 END) / 2000, 3) AS DECIMAL(12,3)) AS ot
    FROM located GROUP BY business_date, location_id, product_category
),
days AS (SELECT CAST(d AS DATE) AS business_date FROM range(DATE '2025-02-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d)),
daily AS (
    SELECT d.business_date, coalesce(sum(c.scans), 0) AS scans, coalesce(sum(c.it), 0) AS it, coalesce(sum(c.ot), 0) AS ot
    FROM days d LEFT JOIN cells c ON c.business_date = d.business_date GROUP BY d.business_date
)
SELECT CAST(sum(scans) AS BIGINT) AS total_scans,
    avg(CAST(scans AS DOUBLE)) FILTER (WHERE isodow(business_date) < 6) AS avg_weekday_scans,
    CAST(sum(it) AS DECIMAL(22,3)) AS inbound_tons, CAST(sum(ot) AS DECIMAL(22,3)) AS outbound_tons
FROM daily
