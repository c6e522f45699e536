-- All units (no filter given), newest movement first, top 100 (ties by item_id).
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev,
           max(scanned_at_utc) AS last_moved_at_utc
    FROM ev GROUP BY item_id
),
u AS (
    SELECT t.item_id, t.tag_id,
        CASE WHEN s.last_ev.t IN ('Receive','CheckIn','Move','Deliver') THEN 'InYard'
             WHEN s.last_ev.t = 'CheckOut' THEN 'CheckedOut' WHEN s.last_ev.t = 'LoadTruck' THEN 'InTransit' END AS status,
        CASE WHEN s.last_ev.t IN ('Receive','CheckIn','Move','Deliver') THEN s.last_ev.l END AS location_id,
        s.last_moved_at_utc
    FROM tagged_units t LEFT JOIN st s ON s.item_id = t.item_id
)
SELECT u.item_id, u.tag_id, u.status, l.location_code, l.site_code, u.last_moved_at_utc
FROM u LEFT JOIN locations l ON l.location_id = u.location_id
ORDER BY u.last_moved_at_utc DESC NULLS LAST, u.item_id LIMIT 100
