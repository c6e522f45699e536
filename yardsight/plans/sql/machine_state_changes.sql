-- Readings whose status differs from the machine's previous reading, and each machine's first.
WITH r AS (
    SELECT DISTINCT m.machine_id,
        coalesce(r.recorded_at_utc, r.received_at_utc) AS recorded_at_utc,
        CAST(r.status_code AS SMALLINT) AS status_code, r.received_at_utc,
        CAST(round_even(r.temperature_c, 1) AS DECIMAL(6,1)) AS temperature_c, r.cycle_count, r.fault_code
    FROM machine_readings r
    JOIN machines m ON m.machine_code = upper(trim(r.machine_code))
    WHERE r.status_code BETWEEN 0 AND 4
),
o AS (
    SELECT machine_id, recorded_at_utc, status_code,
        lag(status_code) OVER (PARTITION BY machine_id ORDER BY recorded_at_utc, received_at_utc, status_code) AS previous_status
    FROM r
)
SELECT * FROM o WHERE previous_status IS NULL OR previous_status <> status_code
