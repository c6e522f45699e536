-- Delivery cards: count, mean transit minutes, tons of all deliveries.
WITH w AS (
    SELECT d.delivery_id, sum(u.weight_lbs) AS lbs
    FROM (SELECT delivery_id, unnest(item_ids) AS item_id FROM deliveries) d
    JOIN tagged_units u ON u.item_id = d.item_id GROUP BY d.delivery_id
)
SELECT count(*) AS delivery_count, avg(date_diff('minute', d.departed_at_utc, d.arrived_at_utc)) AS avg_transit_minutes,
    CAST(sum(CAST(round(coalesce(w.lbs, 0) / 2000, 3) AS DECIMAL(12,3))) AS DECIMAL(22,3)) AS tons_delivered
FROM deliveries d LEFT JOIN w ON w.delivery_id = d.delivery_id
