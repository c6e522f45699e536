-- Totals of the overdue report (threshold 30 days, as of 2025-07-08 00:00 UTC).
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev,
           max(scanned_at_utc) AS last_moved_at_utc
    FROM ev GROUP BY item_id
),
y AS (
    SELECT t.pieces, CAST(round(t.weight_lbs / 2000, 2) AS DECIMAL(12,2)) AS tons,
        CAST(date_diff('hour', timezone('UTC', s.last_moved_at_utc), TIMESTAMP '2025-07-08 00:00:00') // 24 AS INTEGER) AS days
    FROM tagged_units t JOIN st s ON s.item_id = t.item_id
    WHERE s.last_ev.t IN ('Receive','CheckIn','Move','Deliver')
)
SELECT count(*) AS overdue_items, count(*) FILTER (WHERE days >= 60) AS critical_items,
    CAST(coalesce(sum(pieces), 0) AS BIGINT) AS pieces, CAST(coalesce(sum(tons), 0) AS DECIMAL(14,2)) AS weight_tons,
    max(days) AS max_days
FROM y WHERE days >= 30
