-- Deliveries and mean transit minutes per route.
WITH sites AS (SELECT DISTINCT site_id, site_code FROM locations)
SELECT concat_ws(' → ', f.site_code, t.site_code) AS route, count(*) AS deliveries,
    avg(date_diff('minute', d.departed_at_utc, d.arrived_at_utc)) AS avg_transit_minutes
FROM deliveries d LEFT JOIN sites f ON f.site_id = d.from_site_id LEFT JOIN sites t ON t.site_id = d.to_site_id
GROUP BY 1
