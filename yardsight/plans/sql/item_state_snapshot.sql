-- Unit state folded from the scan log in arrival (event_id) order.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
last_ev AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev,
           max(scanned_at_utc) AS last_moved_at_utc, count(*) AS event_count
    FROM ev GROUP BY item_id
)
SELECT u.item_id, u.tag_id,
    CASE WHEN l.last_ev.t IN ('Receive','CheckIn','Move','Deliver') THEN 'InYard'
         WHEN l.last_ev.t = 'CheckOut' THEN 'CheckedOut'
         WHEN l.last_ev.t = 'LoadTruck' THEN 'InTransit' END AS status,
    CASE WHEN l.last_ev.t IN ('Receive','CheckIn','Move','Deliver') THEN l.last_ev.l END AS location_id,
    l.last_moved_at_utc,
    CAST(coalesce(l.event_count, 0) AS BIGINT) AS event_count
FROM tagged_units u LEFT JOIN last_ev l ON l.item_id = u.item_id
