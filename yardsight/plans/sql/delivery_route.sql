-- Position trail of the delivery with the most accepted pings (ties: smallest delivery_id).
WITH p AS (
    SELECT DISTINCT * FROM gps_pings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND truck_id IN (SELECT truck_id FROM deliveries)
),
m AS (
    SELECT p.ping_id, arg_max(d.delivery_id, {'a': d.departed_at_utc, 'b': d.delivery_id}) AS delivery_id
    FROM p JOIN deliveries d ON d.truck_id = p.truck_id AND d.departed_at_utc <= p.recorded_at_utc
     AND p.recorded_at_utc <= coalesce(d.arrived_at_utc, TIMESTAMPTZ '2025-07-08 00:00:00+00')
    GROUP BY p.ping_id
),
top AS (SELECT delivery_id FROM m GROUP BY 1 ORDER BY count(*) DESC, delivery_id LIMIT 1)
SELECT p.ping_id, CAST(round_even(p.latitude * 1e6, 0) / 1e6 AS DECIMAL(9,6)) AS latitude,
    CAST(round_even(p.longitude * 1e6, 0) / 1e6 AS DECIMAL(9,6)) AS longitude,
    CAST(round_even(CASE WHEN p.speed_mph IS NOT NULL THEN least(greatest(p.speed_mph, 0), 999) END * 10, 0) / 10 AS DECIMAL(5,1)) AS speed_mph,
    CAST(((p.heading_deg % 360) + 360) % 360 AS SMALLINT) AS heading_deg, p.recorded_at_utc
FROM p JOIN m ON m.ping_id = p.ping_id WHERE m.delivery_id = (SELECT delivery_id FROM top)
ORDER BY p.recorded_at_utc, p.ping_id
