-- Hourly machine health per machine and UTC hour; date key from the plant (Chicago) date.
WITH r AS (
    SELECT DISTINCT m.machine_id,
        coalesce(r.recorded_at_utc, r.received_at_utc) AS recorded_at_utc,
        CAST(round_even(r.temperature_c, 1) AS DECIMAL(6,1)) AS temperature_c,
        r.status_code, r.cycle_count, r.fault_code, r.received_at_utc
    FROM machine_readings r
    JOIN machines m ON m.machine_code = upper(trim(r.machine_code))
    WHERE r.status_code BETWEEN 0 AND 4
)
SELECT machine_id, timezone('UTC', date_trunc('hour', timezone('UTC', recorded_at_utc))) AS hour_start_utc,
    CAST(strftime(CAST(timezone('America/Chicago', timezone('UTC', date_trunc('hour', timezone('UTC', recorded_at_utc)))) AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
    count(*) AS samples,
    CAST(round(avg(temperature_c), 1) AS DECIMAL(6,1)) AS avg_temperature_c,
    max(temperature_c) AS max_temperature_c,
    CAST(round(avg(CASE WHEN status_code = 2 THEN 100.0 ELSE 0 END), 1) AS DECIMAL(5,1)) AS running_pct,
    count(*) FILTER (WHERE status_code = 3) AS fault_samples,
    max(cycle_count) AS max_cycle_count
FROM r GROUP BY 1, 2, 3
