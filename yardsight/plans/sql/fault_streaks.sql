-- Runs of at least three consecutive fault readings per machine.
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
)
SELECT machine_id, min(recorded_at_utc) AS started_at_utc, max(recorded_at_utc) AS ended_at_utc,
    count(*) AS readings, arg_min(fault_code, pos) AS first_fault_code
FROM o WHERE status_code = 3
GROUP BY machine_id, pos - fpos
HAVING count(*) >= 3
