-- One row per delivery with route sites, transit minutes, unit count and tons.
WITH sites AS (SELECT DISTINCT site_id, site_code, time_zone_id FROM locations),
w AS (
    SELECT d.delivery_id, sum(u.weight_lbs) AS lbs
    FROM (SELECT delivery_id, unnest(item_ids) AS item_id FROM deliveries) d
    JOIN tagged_units u ON u.item_id = d.item_id
    GROUP BY d.delivery_id
)
SELECT d.delivery_id, d.truck_id, f.site_code AS from_site_code, t.site_code AS to_site_code, d.status,
    d.departed_at_utc, d.arrived_at_utc,
    CAST(strftime(CAST(timezone(CASE f.time_zone_id
            WHEN 'Central Standard Time' THEN 'America/Chicago'
            WHEN 'Mountain Standard Time' THEN 'America/Denver'
            WHEN 'Eastern Standard Time' THEN 'America/New_York'
            WHEN 'W. Europe Standard Time' THEN 'Europe/Berlin'
            WHEN 'AUS Eastern Standard Time' THEN 'Australia/Sydney' END,
            d.departed_at_utc) AS DATE), '%Y%m%d') AS INTEGER) AS departed_date_key,
    CAST(date_diff('minute', d.departed_at_utc, d.arrived_at_utc) AS INTEGER) AS transit_minutes,
    CAST(coalesce(len(d.item_ids), 0) AS BIGINT) AS item_count,
    CAST(round(coalesce(w.lbs, 0) / 2000, 3) AS DECIMAL(12,3)) AS weight_tons
FROM deliveries d
LEFT JOIN sites f ON f.site_id = d.from_site_id
LEFT JOIN sites t ON t.site_id = d.to_site_id
LEFT JOIN w ON w.delivery_id = d.delivery_id
