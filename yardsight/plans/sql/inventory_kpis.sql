-- Header of the inventory report over its location rows.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev FROM ev GROUP BY item_id),
y AS (
    SELECT s.last_ev.l AS location_id, t.weight_lbs
    FROM tagged_units t JOIN st s ON s.item_id = t.item_id
    WHERE s.last_ev.t IN ('Receive','CheckIn','Move','Deliver')
),
per AS (
    SELECT l.capacity_tons AS cap, count(y.location_id) AS items, coalesce(sum(y.weight_lbs), 0) AS lbs
    FROM locations l LEFT JOIN y ON y.location_id = l.location_id
    WHERE l.is_active AND l.site_is_active GROUP BY l.location_id, l.capacity_tons
),
r AS (
    SELECT items, CAST(round(lbs / 2000, 3) AS DECIMAL(12,3)) AS tons, cap,
        CASE WHEN cap > 0 THEN CAST(CAST((2 * CAST(lbs * 100 AS HUGEINT) * 10000 + CAST(cap * 100 AS HUGEINT) * 2000)
            // (2 * CAST(cap * 100 AS HUGEINT) * 2000) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(9,4)) END AS util
    FROM per
)
SELECT CAST(sum(items) AS BIGINT) AS items, CAST(sum(tons) AS DECIMAL(14,3)) AS weight_tons,
    -- exact half-up rounding of tons / capacity to 4 places, in integers
    CASE WHEN sum(cap) > 0 THEN CAST(CAST((2 * CAST(sum(tons) * 1000 AS HUGEINT) * 10000 + CAST(sum(cap) * 100 AS HUGEINT) * 10)
        // (2 * CAST(sum(cap) * 100 AS HUGEINT) * 10) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(9,4)) END AS utilization,
    count(*) FILTER (WHERE util >= 0.85) AS locations_over_85
FROM r
