-- Newest 200 events of the unit with the most events (ties: smallest item_id).
WITH busiest AS (
    SELECT e.item_id FROM (SELECT DISTINCT event_id, item_id FROM scan_events) e
    GROUP BY e.item_id ORDER BY count(*) DESC, e.item_id LIMIT 1
),
tag AS (SELECT t.tag_id FROM tagged_units t JOIN busiest b ON b.item_id = t.item_id),
unit AS (SELECT item_id FROM tagged_units WHERE tag_id = (SELECT upper(trim(tag_id)) FROM tag))
SELECT DISTINCT event_id, event_type, from_location_id, to_location_id, operator_id, station_id,
    delivery_id, scanned_at_utc
FROM scan_events WHERE item_id IN (SELECT item_id FROM unit)
ORDER BY scanned_at_utc DESC, event_id DESC LIMIT 200
