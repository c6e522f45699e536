-- Daily movement roll-up: one row per (site-local business day, location, product category).
WITH ev AS (
    SELECT DISTINCT e.event_id, e.item_id, e.event_type, e.from_location_id, e.to_location_id,
           e.operator_id, e.weight_lbs, e.scanned_at_utc, p.category AS product_category
    FROM scan_events e
    JOIN tagged_units u ON u.item_id = e.item_id
    JOIN products p ON p.product_id = u.product_id
),
sides AS (
    SELECT ev.*, 'Out' AS direction, from_location_id AS location_id FROM ev
    UNION ALL
    SELECT ev.*, 'In' AS direction, to_location_id AS location_id FROM ev
),
located AS (
    SELECT s.*, CAST(timezone(CASE l.time_zone_id
            WHEN 'Central Standard Time' THEN 'America/Chicago'
            WHEN 'Mountain Standard Time' THEN 'America/Denver'
            WHEN 'Eastern Standard Time' THEN 'America/New_York'
            WHEN 'W. Europe Standard Time' THEN 'Europe/Berlin'
            WHEN 'AUS Eastern Standard Time' THEN 'Australia/Sydney' END,
            s.scanned_at_utc) AS DATE) AS business_date
    FROM sides s JOIN locations l ON l.location_id = s.location_id
)
SELECT business_date, location_id, product_category,
    CAST(count(*) FILTER (WHERE direction = 'In'  AND event_type = 'Receive')   AS INTEGER) AS receipts,
    CAST(count(*) FILTER (WHERE direction = 'In'  AND event_type = 'CheckIn')   AS INTEGER) AS check_ins,
    CAST(count(*) FILTER (WHERE direction = 'Out' AND event_type = 'CheckOut')  AS INTEGER) AS check_outs,
    CAST(count(*) FILTER (WHERE direction = 'In'  AND event_type = 'Move')      AS INTEGER) AS moves_in,
    CAST(count(*) FILTER (WHERE direction = 'Out' AND event_type = 'Move')      AS INTEGER) AS moves_out,
    CAST(count(*) FILTER (WHERE direction = 'Out' AND event_type = 'LoadTruck') AS INTEGER) AS truck_loads,
    CAST(count(*) FILTER (WHERE direction = 'In'  AND event_type = 'Deliver')   AS INTEGER) AS truck_deliveries,
    CAST(count(*) FILTER (WHERE direction = 'In')  AS INTEGER) AS inbound_events,
    CAST(count(*) FILTER (WHERE direction = 'Out') AS INTEGER) AS outbound_events,
    CAST(round(sum(CASE WHEN direction = 'In'  THEN weight_lbs ELSE 0 END) / 2000, 3) AS DECIMAL(12,3)) AS inbound_tons,
    CAST(round(sum(CASE WHEN direction = 'Out' THEN weight_lbs ELSE 0 END) / 2000, 3) AS DECIMAL(12,3)) AS outbound_tons,
    CAST(count(DISTINCT item_id) AS INTEGER) AS distinct_items,
    CAST(count(DISTINCT operator_id) AS INTEGER) AS distinct_operators,
    min(scanned_at_utc) AS first_scan_at_utc,
    max(scanned_at_utc) AS last_scan_at_utc
FROM located
GROUP BY business_date, location_id, product_category
