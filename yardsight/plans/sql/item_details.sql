-- Decoded detail row per unit as of 2025-07-08 00:00 UTC.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev,
           max(scanned_at_utc) AS last_moved_at_utc
    FROM ev GROUP BY item_id
),
u AS (
    SELECT t.*, CASE WHEN s.last_ev.t IN ('Receive','CheckIn','Move','Deliver') THEN 'InYard'
                     WHEN s.last_ev.t = 'CheckOut' THEN 'CheckedOut' WHEN s.last_ev.t = 'LoadTruck' THEN 'InTransit' END AS status,
        CASE WHEN s.last_ev.t IN ('Receive','CheckIn','Move','Deliver') THEN s.last_ev.l END AS location_id,
        s.last_moved_at_utc
    FROM tagged_units t LEFT JOIN st s ON s.item_id = t.item_id
)
SELECT u.item_id, u.tag_id, p.product_code, p.category, u.heat_number, u.pieces, u.weight_lbs, u.status,
    l.location_code, l.site_code, u.last_moved_at_utc,
    CAST(date_diff('hour', timezone('UTC', u.last_moved_at_utc), TIMESTAMP '2025-07-08 00:00:00') // 24 AS INTEGER) AS days_since_last_move
FROM u LEFT JOIN products p ON p.product_id = u.product_id LEFT JOIN locations l ON l.location_id = u.location_id
