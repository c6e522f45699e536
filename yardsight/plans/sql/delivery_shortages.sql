-- Load lists against load and unload scans.
WITH l AS (SELECT DISTINCT delivery_id, unnest(item_ids) AS item_id FROM deliveries),
s AS (SELECT DISTINCT delivery_id, item_id, event_type FROM scan_events WHERE event_type IN ('LoadTruck', 'Deliver')),
x AS (
    SELECT l.delivery_id, l.item_id,
        EXISTS (SELECT 1 FROM s WHERE s.delivery_id = l.delivery_id AND s.item_id = l.item_id AND s.event_type = 'LoadTruck') AS ld,
        EXISTS (SELECT 1 FROM s WHERE s.delivery_id = l.delivery_id AND s.item_id = l.item_id AND s.event_type = 'Deliver') AS ul
    FROM l WHERE l.item_id IS NOT NULL
),
a AS (
    SELECT x.delivery_id, count(*) AS listed, count(*) FILTER (WHERE ld) AS loaded, count(*) FILTER (WHERE ul) AS unloaded,
        count(*) FILTER (WHERE NOT ul) AS gone, sum(u.weight_lbs) FILTER (WHERE NOT ul) AS lbs
    FROM x LEFT JOIN tagged_units u ON u.item_id = x.item_id GROUP BY x.delivery_id
),
n AS (
    SELECT s.delivery_id, count(DISTINCT s.item_id) AS unlisted
    FROM s WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.delivery_id = s.delivery_id AND l.item_id = s.item_id)
    GROUP BY s.delivery_id
)
SELECT d.delivery_id, d.status, coalesce(a.listed, 0) AS listed, coalesce(a.loaded, 0) AS loaded,
    coalesce(a.unloaded, 0) AS unloaded, coalesce(n.unlisted, 0) AS unlisted,
    CASE WHEN d.status = 'Delivered' THEN coalesce(a.gone, 0) ELSE 0 END AS missing,
    CASE WHEN d.status = 'Delivered' THEN CAST(round(coalesce(a.lbs, 0) * 0.0005, 3) AS DECIMAL(22,3)) ELSE 0 END AS missing_tons
FROM deliveries d LEFT JOIN a ON a.delivery_id = d.delivery_id LEFT JOIN n ON n.delivery_id = d.delivery_id
