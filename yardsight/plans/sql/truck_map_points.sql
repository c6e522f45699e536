-- Distinct accepted positions of each truck.
WITH p AS (
    SELECT DISTINCT truck_id, CAST(round_even(latitude, 6) AS DECIMAL(9,6)) AS latitude,
        CAST(round_even(longitude, 6) AS DECIMAL(9,6)) AS longitude
    FROM gps_pings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND truck_id IN (SELECT truck_id FROM deliveries)
)
SELECT p.truck_id, t.truck_code, p.latitude, p.longitude FROM p LEFT JOIN trucks t ON t.truck_id = p.truck_id
