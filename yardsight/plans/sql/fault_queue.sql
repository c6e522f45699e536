-- Units, tons and unit hours that wait at a machine's location during each lasting fault.
WITH r AS (
    SELECT DISTINCT m.machine_id,
        coalesce(r.recorded_at_utc, r.received_at_utc) AS recorded_at_utc,
        r.status_code, r.received_at_utc, CAST(r.fault_code AS SMALLINT) AS fault_code,
        CAST(round_even(r.temperature_c, 1) AS DECIMAL(6,1)) AS temperature_c, r.cycle_count
    FROM machine_readings r
    JOIN machines m ON m.machine_code = upper(trim(r.machine_code))
    WHERE r.status_code BETWEEN 0 AND 4
),
o AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY recorded_at_utc, received_at_utc, status_code) AS pos,
        sum(CASE WHEN status_code = 3 THEN 1 ELSE 0 END) OVER (PARTITION BY machine_id
            ORDER BY recorded_at_utc, received_at_utc, status_code ROWS UNBOUNDED PRECEDING) AS fpos
    FROM r
),
f AS (
    SELECT machine_id, min(recorded_at_utc) AS started_at_utc, max(recorded_at_utc) AS ended_at_utc,
        count(*) AS readings, arg_min(fault_code, pos) AS first_fault_code
    FROM o WHERE status_code = 3
    GROUP BY machine_id, pos - fpos
    HAVING count(*) >= 3
),
ev AS (SELECT DISTINCT event_id, item_id, to_location_id, scanned_at_utc FROM scan_events),
l AS (
    SELECT *, lead(scanned_at_utc) OVER (PARTITION BY item_id ORDER BY scanned_at_utc, event_id) AS departed
    FROM ev
),
w AS (
    SELECT f.machine_id, f.started_at_utc, l.item_id,
        sum(date_diff('microsecond', greatest(l.scanned_at_utc, f.started_at_utc),
            least(coalesce(l.departed, f.ended_at_utc), f.ended_at_utc))) AS micros
    FROM f JOIN machines m USING (machine_id)
    JOIN locations p ON p.location_id = m.location_id
    JOIN l ON l.to_location_id = m.location_id AND l.scanned_at_utc < f.ended_at_utc
        AND (l.departed IS NULL OR l.departed > f.started_at_utc)
    GROUP BY ALL
),
q AS (
    SELECT w.machine_id, w.started_at_utc, count(*) AS units, sum(coalesce(u.weight_lbs, 0)) AS lbs, sum(micros) AS micros
    FROM w LEFT JOIN tagged_units u USING (item_id) GROUP BY ALL
)
SELECT f.machine_id, f.started_at_utc, f.ended_at_utc, m.location_id, coalesce(q.units, 0) AS units,
    CAST(floor(coalesce(q.lbs, 0) / 2 + 0.5) / 1000 AS DECIMAL(22,3)) AS tons,
    coalesce(q.micros, 0) / 3600000000.0 AS unit_hours
FROM f JOIN machines m USING (machine_id) LEFT JOIN q USING (machine_id, started_at_utc)
