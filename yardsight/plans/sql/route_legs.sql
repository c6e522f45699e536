-- Distance, bearing and implied speed between consecutive accepted pings of each delivery.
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
c AS (
    SELECT p.ping_id, m.delivery_id, p.recorded_at_utc,
        CAST(CAST(round_even(p.latitude * 1e6, 0) / 1e6 AS DECIMAL(9,6)) AS DOUBLE) AS lat,
        CAST(CAST(round_even(p.longitude * 1e6, 0) / 1e6 AS DECIMAL(9,6)) AS DOUBLE) AS lon
    FROM p JOIN m ON m.ping_id = p.ping_id WHERE m.delivery_id IS NOT NULL
),
o AS (
    SELECT *, lag(ping_id) OVER w AS prev_ping_id, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon,
        lag(recorded_at_utc) OVER w AS pts
    FROM c WINDOW w AS (PARTITION BY delivery_id ORDER BY recorded_at_utc, ping_id)
),
g AS (
    SELECT *, sin(radians(lat - plat) / 2) ^ 2 + cos(radians(plat)) * cos(radians(lat)) * sin(radians(lon - plon) / 2) ^ 2 AS a,
        (epoch_us(recorded_at_utc) - epoch_us(pts)) / 1e6 AS elapsed_s,
        degrees(atan2(sin(radians(lon - plon)) * cos(radians(lat)),
                      cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon - plon)))) AS deg
    FROM o WHERE prev_ping_id IS NOT NULL
)
SELECT ping_id, delivery_id, prev_ping_id, 3958.8 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance_miles,
    CAST(((CAST(round_even(deg, 0) AS INTEGER) % 360) + 360) % 360 AS INTEGER) AS bearing_deg, elapsed_s,
    CASE WHEN elapsed_s <> 0 THEN 3958.8 * 2 * atan2(sqrt(a), sqrt(1 - a)) / (elapsed_s / 3600) END AS implied_mph
FROM g
