-- Per-machine measures over hourly health rows.
WITH r AS (
    SELECT DISTINCT m.machine_id, coalesce(r.recorded_at_utc, r.received_at_utc) AS recorded_at_utc,
        CAST(round_even(r.temperature_c, 1) AS DECIMAL(6,1)) AS temperature_c, r.status_code, r.cycle_count,
        r.fault_code, r.received_at_utc
    FROM machine_readings r JOIN machines m ON m.machine_code = upper(trim(r.machine_code))
    WHERE r.status_code BETWEEN 0 AND 4
),
h AS (
    SELECT machine_id, timezone('UTC', date_trunc('hour', timezone('UTC', recorded_at_utc))) AS hour_start_utc, count(*) AS samples,
        CAST(round(avg(temperature_c), 1) AS DECIMAL(6,1)) AS avg_t, max(temperature_c) AS max_t,
        CAST(round(avg(CASE WHEN status_code = 2 THEN 100.0 ELSE 0 END), 1) AS DECIMAL(5,1)) AS running_pct,
        count(*) FILTER (WHERE status_code = 3) AS fault_samples
    FROM r GROUP BY 1, 2
)
SELECT h.machine_id, m.machine_code,
    sum(CAST(avg_t AS DOUBLE) * samples) FILTER (WHERE avg_t IS NOT NULL) / sum(samples) FILTER (WHERE avg_t IS NOT NULL) AS avg_temperature_c,
    max(max_t) AS max_temperature_c,
    sum(CAST(running_pct AS DOUBLE) * samples) / sum(samples) / 100.0 AS running_share,
    sum(fault_samples) / CAST(sum(samples) AS DOUBLE) AS fault_share,
    count(*) FILTER (WHERE coalesce(max_t, 0) >= coalesce(m.temp_warn_c, 0)) AS hours_over_warning
FROM h LEFT JOIN machines m ON m.machine_id = h.machine_id
GROUP BY h.machine_id, m.machine_code
