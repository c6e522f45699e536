-- Readings with fewer than 20,000 later ones of their machine.
WITH readings AS (
SELECT DISTINCT m.machine_id,
    coalesce(r.recorded_at_utc, r.received_at_utc) AS recorded_at_utc,
    CAST(round_even(r.temperature_c, 1) AS DECIMAL(6,1)) AS temperature_c,
    CAST(r.status_code AS SMALLINT) AS status_code, r.cycle_count,
    CAST(r.fault_code AS SMALLINT) AS fault_code, r.received_at_utc
FROM machine_readings r
JOIN machines m ON m.machine_code = upper(trim(r.machine_code))
WHERE r.status_code BETWEEN 0 AND 4
)
SELECT * FROM readings QUALIFY rank() OVER (PARTITION BY machine_id ORDER BY recorded_at_utc DESC) <= 20000
