-- Clean scan log: distinct events with known unit, operator and locations, plus business date.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
z AS (
    SELECT location_id, CASE time_zone_id
        WHEN 'Central Standard Time' THEN 'America/Chicago'
        WHEN 'Mountain Standard Time' THEN 'America/Denver'
        WHEN 'Eastern Standard Time' THEN 'America/New_York'
        WHEN 'W. Europe Standard Time' THEN 'Europe/Berlin'
        WHEN 'AUS Eastern Standard Time' THEN 'Australia/Sydney' END AS zone
    FROM locations
)
SELECT e.*, CAST(timezone(coalesce(t.zone, f.zone), e.scanned_at_utc) AS DATE) AS business_date
FROM ev e
LEFT JOIN z f ON f.location_id = e.from_location_id
LEFT JOIN z t ON t.location_id = e.to_location_id
WHERE e.item_id IN (SELECT item_id FROM tagged_units)
  AND e.operator_id IN (SELECT operator_id FROM operators)
  AND (e.from_location_id IS NULL OR f.location_id IS NOT NULL)
  AND (e.to_location_id IS NULL OR t.location_id IS NOT NULL)
