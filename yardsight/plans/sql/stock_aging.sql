-- Units in the yard and their tons per ageing bucket as of 2025-07-08 00:00 UTC.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev,
           max(scanned_at_utc) AS last_moved_at_utc
    FROM ev GROUP BY item_id
),
u AS (
    SELECT CAST(round(t.weight_lbs / 2000, 3) AS DECIMAL(12,3)) AS tons,
        date_diff('hour', timezone('UTC', s.last_moved_at_utc), TIMESTAMP '2025-07-08 00:00:00') // 24 AS days
    FROM tagged_units t JOIN st s ON s.item_id = t.item_id
    WHERE s.last_ev.t IN ('Receive','CheckIn','Move','Deliver')
)
SELECT CASE WHEN days < 7 THEN '0-6 days' WHEN days < 30 THEN '7-29 days' WHEN days < 90 THEN '30-89 days' ELSE '90+ days' END AS aging_bucket,
    CASE WHEN days < 7 THEN 1 WHEN days < 30 THEN 2 WHEN days < 90 THEN 3 ELSE 4 END AS aging_bucket_sort,
    count(*) AS items_in_yard, CAST(sum(tons) AS DECIMAL(22,3)) AS tons
FROM u GROUP BY 1, 2
