-- Units, pieces and tons in the yard as of 2025-07-08 00:00 UTC, and open rejected scans.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev FROM ev GROUP BY item_id),
y AS (
    SELECT t.pieces, CAST(round(t.weight_lbs / 2000, 3) AS DECIMAL(12,3)) AS tons
    FROM tagged_units t JOIN st s ON s.item_id = t.item_id
    WHERE s.last_ev.t IN ('Receive','CheckIn','Move','Deliver')
)
SELECT (SELECT count(*) FROM y) AS items_in_yard, (SELECT CAST(coalesce(sum(pieces), 0) AS BIGINT) FROM y) AS pieces,
    (SELECT CAST(coalesce(sum(tons), 0) AS DECIMAL(22,3)) FROM y) AS tons,
    (SELECT count(*) FROM scan_exceptions WHERE resolved_at_utc IS NULL) AS open_exceptions
