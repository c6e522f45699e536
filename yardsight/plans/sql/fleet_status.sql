-- Fleet board: every truck, its active delivery and its latest accepted position.
WITH sites AS (SELECT DISTINCT site_id, site_code FROM locations),
p AS (
    SELECT DISTINCT * FROM gps_pings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND truck_id IN (SELECT truck_id FROM deliveries)
),
last AS (
    SELECT truck_id, arg_max({'lat': CAST(round_even(latitude * 1e6, 0) / 1e6 AS DECIMAL(9,6)),
                              'lon': CAST(round_even(longitude * 1e6, 0) / 1e6 AS DECIMAL(9,6)),
                              'spd': CAST(round_even(CASE WHEN speed_mph IS NOT NULL THEN least(greatest(speed_mph, 0), 999) END * 10, 0) / 10 AS DECIMAL(5,1)),
                              'at': recorded_at_utc}, {'t': recorded_at_utc, 'p': ping_id}) AS x
    FROM p GROUP BY truck_id
),
active AS (
    SELECT d.truck_id, d.delivery_id, f.site_code AS from_site_code, t.site_code AS to_site_code,
        o.display_name AS driver_name, len(d.item_ids) AS items_on_board
    FROM deliveries d LEFT JOIN sites f ON f.site_id = d.from_site_id LEFT JOIN sites t ON t.site_id = d.to_site_id
    LEFT JOIN operators o ON o.operator_id = d.driver_operator_id
    WHERE d.status = 'InTransit'
)
SELECT tr.truck_id, a.delivery_id IS NOT NULL AS on_delivery, a.delivery_id, a.from_site_code, a.to_site_code,
    a.driver_name, CAST(coalesce(a.items_on_board, 0) AS BIGINT) AS items_on_board,
    last.x.lat AS latitude, last.x.lon AS longitude, last.x.spd AS speed_mph, last.x.at AS last_ping_at_utc
FROM (SELECT DISTINCT truck_id FROM deliveries) tr
LEFT JOIN active a ON a.truck_id = tr.truck_id LEFT JOIN last ON last.truck_id = tr.truck_id
