-- Inbound, outbound and net tons per product category over the roll-up.
WITH ev AS (
    SELECT DISTINCT e.event_id, e.item_id, e.from_location_id, e.to_location_id, e.weight_lbs, e.scanned_at_utc,
           p.category AS product_category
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
    SELECT product_category,
        CAST(round(sum(CASE WHEN direction = 'In' THEN weight_lbs ELSE 0 END) / 2000, 3) AS DECIMAL(12,3)) AS i,
        CAST(round(sum(CASE WHEN direction = 'Out' THEN weight_lbs ELSE 0 END) / 2000, 3) AS DECIMAL(12,3)) AS o
    FROM located GROUP BY business_date, location_id, product_category
)
SELECT product_category, CAST(sum(i) AS DECIMAL(22,3)) AS inbound_tons, CAST(sum(o) AS DECIMAL(22,3)) AS outbound_tons,
    CAST(sum(i) - sum(o) AS DECIMAL(23,3)) AS net_tons
FROM cells GROUP BY product_category
