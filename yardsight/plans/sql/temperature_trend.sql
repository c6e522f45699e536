-- Sample-weighted mean temperature per plant date and machine.
WITH r AS (
    SELECT DISTINCT m.machine_id, coalesce(r.recorded_at_utc, r.received_at_utc) AS recorded_at_utc,
        CAST(round_even(r.temperature_c, 1) AS DECIMAL(6,1)) AS temperature_c, r.status_code, r.cycle_count,
        r.fault_code, r.received_at_utc
    FROM machine_readings r JOIN machines m ON m.machine_code = upper(trim(r.machine_code))
    WHERE r.status_code BETWEEN 0 AND 4
),
h AS (
    SELECT machine_id, timezone('UTC', date_trunc('hour', timezone('UTC', recorded_at_utc))) AS hour_start_utc, count(*) AS samples,
        CAST(round(avg(temperature_c), 1) AS DECIMAL(6,1)) AS avg_t
    FROM r GROUP BY 1, 2
)
SELECT CAST(strftime(CAST(timezone('America/Chicago', hour_start_utc) AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
    machine_id, sum(CAST(avg_t AS DOUBLE) * samples) / sum(samples) AS avg_temperature_c
FROM h WHERE avg_t IS NOT NULL GROUP BY 1, 2
