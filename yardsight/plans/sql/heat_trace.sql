-- Every accepted scan of the units of the heat with the most units (ties: smallest heat).
WITH h AS (
    SELECT upper(trim(heat_number)) AS heat FROM tagged_units
    GROUP BY 1 ORDER BY count(*) DESC, heat LIMIT 1
),
u AS (SELECT item_id, tag_id, heat_number FROM tagged_units WHERE upper(trim(heat_number)) = (SELECT heat FROM h))
SELECT DISTINCT e.event_id, e.item_id, u.tag_id, u.heat_number, e.event_type, e.from_location_id,
    e.to_location_id, e.scanned_at_utc
FROM scan_events e JOIN u ON u.item_id = e.item_id
