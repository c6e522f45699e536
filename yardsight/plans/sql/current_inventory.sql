-- Snapshot of every unit with at least one event, as of 2025-07-08 00:00 UTC.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev,
           max(scanned_at_utc) AS last_moved_at_utc
    FROM ev GROUP BY item_id
),
j AS (
    SELECT u.item_id, u.tag_id, u.product_id, u.heat_number,
        CASE WHEN s.last_ev.t IN ('Receive','CheckIn','Move','Deliver') THEN 'InYard'
             WHEN s.last_ev.t = 'CheckOut' THEN 'CheckedOut'
             WHEN s.last_ev.t = 'LoadTruck' THEN 'InTransit' END AS status,
        CASE WHEN s.last_ev.t IN ('Receive','CheckIn','Move','Deliver') THEN s.last_ev.l END AS location_id,
        u.pieces, CAST(round(u.weight_lbs / 2000, 3) AS DECIMAL(12,3)) AS weight_tons,
        s.last_moved_at_utc,
        CAST(date_diff('hour', timezone('UTC', s.last_moved_at_utc), TIMESTAMP '2025-07-08 00:00:00') // 24 AS INTEGER) AS days_since_last_move
    FROM tagged_units u JOIN st s ON s.item_id = u.item_id
)
SELECT *,
    CASE WHEN days_since_last_move < 7 THEN '0-6 days' WHEN days_since_last_move < 30 THEN '7-29 days'
         WHEN days_since_last_move < 90 THEN '30-89 days' ELSE '90+ days' END AS aging_bucket,
    CASE WHEN days_since_last_move < 7 THEN 1 WHEN days_since_last_move < 30 THEN 2
         WHEN days_since_last_move < 90 THEN 3 ELSE 4 END AS aging_bucket_sort
FROM j
