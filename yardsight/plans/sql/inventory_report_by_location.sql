-- Location, site subtotal and grand total rows of the paginated inventory report.
WITH ev AS (SELECT DISTINCT * FROM scan_events),
st AS (
    SELECT item_id, arg_max({'t': event_type, 'l': to_location_id}, event_id) AS last_ev,
           max(scanned_at_utc) AS last_moved_at_utc
    FROM ev GROUP BY item_id
),
y AS (
    SELECT s.last_ev.l AS location_id, t.pieces, t.weight_lbs,
        CAST(date_diff('hour', timezone('UTC', s.last_moved_at_utc), TIMESTAMP '2025-07-08 00:00:00') // 24 AS INTEGER) AS days
    FROM tagged_units t JOIN st s ON s.item_id = t.item_id
    WHERE s.last_ev.t IN ('Receive','CheckIn','Move','Deliver')
),
per AS (
    SELECT l.site_code, l.location_code, l.capacity_tons,
        count(y.location_id) AS items, coalesce(sum(y.pieces), 0) AS pieces,
        coalesce(sum(y.weight_lbs), 0) AS lbs, max(y.days) AS max_days
    FROM locations l LEFT JOIN y ON y.location_id = l.location_id
    WHERE l.is_active AND l.site_is_active
    GROUP BY l.location_id, l.site_code, l.location_code, l.capacity_tons
),
r AS (
    SELECT CASE GROUPING(site_code, location_code) WHEN 0 THEN 'Location' WHEN 1 THEN 'Site' ELSE 'Total' END AS row_level,
        site_code, location_code, sum(items) AS items, sum(pieces) AS pieces, sum(lbs) AS lbs,
        sum(capacity_tons) AS cap, max(max_days) AS max_days_idle
    FROM per GROUP BY ROLLUP (site_code, location_code)
)
SELECT row_level, site_code, location_code, CAST(items AS BIGINT) AS items, CAST(pieces AS BIGINT) AS pieces,
    CAST(round(lbs / 2000, 3) AS DECIMAL(12,3)) AS weight_tons, CAST(cap AS DECIMAL(12,2)) AS capacity_tons,
    -- exact half-up rounding of lbs / (cap x 2000) to 4 places, in integers
    CASE WHEN cap > 0 THEN CAST(CAST((2 * CAST(lbs * 100 AS HUGEINT) * 10000 + CAST(cap * 100 AS HUGEINT) * 2000)
        // (2 * CAST(cap * 100 AS HUGEINT) * 2000) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(9,4)) END AS utilization,
    CAST(max_days_idle AS INTEGER) AS max_days_idle
FROM r
