-- Receipts, check-ins, check-outs, moves and truck movements per roll-up day.
WITH ev AS (
    SELECT DISTINCT e.event_id, e.item_id, e.event_type, e.from_location_id, e.to_location_id, e.scanned_at_utc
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
)
SELECT business_date,
    count(*) FILTER (WHERE direction = 'In' AND event_type = 'Receive') AS receipts,
    count(*) FILTER (WHERE direction = 'In' AND event_type = 'CheckIn') AS check_ins,
    count(*) FILTER (WHERE direction = 'Out' AND event_type = 'CheckOut') AS check_outs,
    count(*) FILTER (WHERE direction = 'In' AND event_type = 'Move') AS moves,
    count(*) FILTER (WHERE (direction = 'Out' AND event_type = 'LoadTruck') OR (direction = 'In' AND event_type = 'Deliver')) AS truck_movements
FROM located GROUP BY business_date
