-- Utilisation of capacity per location holding stock.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev FROM ev GROUP BY item_id),
u AS (
    SELECT s.last_ev.l AS location_id, CAST(round(t.weight_lbs / 2000, 3) AS DECIMAL(12,3)) AS tons
    FROM tagged_units t JOIN st s ON s.item_id = t.item_id
    WHERE s.last_ev.t IN ('Receive','CheckIn','Move','Deliver')
)
SELECT l.location_id, l.location_code, CAST(sum(u.tons) AS DECIMAL(22,3)) AS tons_on_hand, l.capacity_tons,
    CASE WHEN l.capacity_tons <> 0 THEN CAST(sum(u.tons) AS DOUBLE) / CAST(l.capacity_tons AS DOUBLE) END AS utilization
FROM u JOIN locations l ON l.location_id = u.location_id
GROUP BY l.location_id, l.location_code, l.capacity_tons
