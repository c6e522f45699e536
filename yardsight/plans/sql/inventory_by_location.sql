-- Stock per active location, empty locations included.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev, max(scanned_at_utc) AS last_moved_at_utc
    FROM ev GROUP BY item_id
),
yard AS (
    SELECT u.item_id, u.pieces, u.weight_lbs, s.last_ev.l AS location_id, s.last_moved_at_utc
    FROM tagged_units u JOIN st s ON s.item_id = u.item_id
    WHERE s.last_ev.t IN ('Receive','CheckIn','Move','Deliver')
),
agg AS (
    SELECT l.location_id, l.site_code, l.location_code, l.location_type, l.capacity_tons,
        count(y.item_id) AS item_count, coalesce(sum(y.pieces), 0) AS pieces,
        coalesce(sum(y.weight_lbs), 0) AS lbs, min(y.last_moved_at_utc) AS oldest_move_at_utc
    FROM locations l LEFT JOIN yard y ON y.location_id = l.location_id
    WHERE l.is_active
    GROUP BY ALL
)
SELECT location_id, site_code, location_code, location_type,
    CAST(item_count AS BIGINT) AS item_count, CAST(pieces AS BIGINT) AS pieces,
    CAST(round(lbs / 2000, 2) AS DECIMAL(12,2)) AS weight_tons, capacity_tons,
    -- exact half-up rounding of lbs / (capacity x 20) to 1 place, in integers; null if the column can't hold it
    CASE WHEN capacity_tons > 0 THEN TRY_CAST(CAST((2 * CAST(lbs * 100 AS HUGEINT) * 10 + CAST(capacity_tons * 100 AS HUGEINT) * 20)
        // (2 * CAST(capacity_tons * 100 AS HUGEINT) * 20) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(6,1)) END AS utilization_pct,
    oldest_move_at_utc
FROM agg
