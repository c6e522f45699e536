-- Active sites after an ALL entry.
SELECT 'ALL' AS site_code, 'All sites' AS label
UNION ALL
SELECT DISTINCT site_code, site_name FROM locations WHERE site_is_active
