-- Accepted scan log decoded with tag, operator, station and location codes.
WITH ev AS (SELECT DISTINCT * FROM scan_events)
SELECT e.event_id, e.item_id, u.tag_id, e.event_type, o.display_name AS operator_name, s.station_code,
    f.location_code AS from_location_code, t.location_code AS to_location_code,
    e.delivery_id, e.reference, e.pieces, e.weight_lbs, e.scanned_at_utc, e.received_at_utc
FROM ev e
JOIN tagged_units u ON u.item_id = e.item_id
JOIN operators o ON o.operator_id = e.operator_id
LEFT JOIN stations s ON s.station_id = e.station_id
LEFT JOIN locations f ON f.location_id = e.from_location_id
LEFT JOIN locations t ON t.location_id = e.to_location_id
