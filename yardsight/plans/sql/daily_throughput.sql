-- Movement totals per calendar day from 2025-02-01 to 2025-04-30, zero-filled.
WITH ev AS (
    SELECT DISTINCT e.event_id, e.item_id, e.event_type, e.from_location_id, e.to_location_id,
           e.weight_lbs, e.scanned_at_utc, p.category AS product_category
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
cells AS (
    SELECT business_date, location_id, product_category,
        count(*) FILTER (WHERE direction = 'In' AND event_type = 'Receive') AS receipts,
        count(*) FILTER (WHERE direction = 'In' AND event_type = 'CheckIn') AS check_ins,
        count(*) FILTER (WHERE direction = 'Out' AND event_type = 'CheckOut') AS check_outs,
        count(*) FILTER (WHERE direction = 'In' AND event_type = 'Move') AS moves_in,
        count(*) FILTER (WHERE direction = 'Out' AND event_type = 'LoadTruck') AS truck_loads,
        count(*) FILTER (WHERE direction = 'In' AND event_type = 'Deliver') AS truck_deliveries,
        CAST(round(sum(CASE WHEN direction = 'In' THEN weight_lbs ELSE 0 END) / 2000, 3) AS DECIMAL(12,3)) AS inbound_tons,
        CAST(round(sum(CASE WHEN direction = 'Out' THEN weight_lbs ELSE 0 END) / 2000, 3) AS DECIMAL(12,3)) AS outbound_tons
    FROM located GROUP BY 1, 2, 3
),
days AS (SELECT CAST(d AS DATE) AS business_date FROM range(DATE '2025-02-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d)),
daily AS (
    SELECT business_date, sum(receipts) r, sum(check_ins) ci, sum(check_outs) co, sum(moves_in) m,
        sum(truck_loads) tl, sum(truck_deliveries) td, sum(inbound_tons) it, sum(outbound_tons) ot
    FROM cells GROUP BY 1
)
SELECT d.business_date,
    CAST(coalesce(r, 0) AS BIGINT) AS receipts, CAST(coalesce(ci, 0) AS BIGINT) AS check_ins,
    CAST(coalesce(co, 0) AS BIGINT) AS check_outs, CAST(coalesce(m, 0) AS BIGINT) AS moves,
    CAST(coalesce(tl, 0) AS BIGINT) AS truck_loads, CAST(coalesce(td, 0) AS BIGINT) AS truck_deliveries,
    CAST(coalesce(r + ci + co + m + tl + td, 0) AS BIGINT) AS scans,
    CAST(coalesce(it, 0) AS DECIMAL(22,3)) AS inbound_tons, CAST(coalesce(ot, 0) AS DECIMAL(22,3)) AS outbound_tons,
    dayofweek(d.business_date) IN (0, 6) AS is_weekend
FROM days d LEFT JOIN daily ON daily.business_date = d.business_date
