-- Readings at or above a machine's warning or alarm limit.
WITH r AS (
    SELECT DISTINCT m.machine_id, coalesce(r.recorded_at_utc, r.received_at_utc) AS recorded_at_utc,
        CAST(round_even(r.temperature_c, 1) AS DECIMAL(6,1)) AS temperature_c, r.status_code, r.cycle_count,
        r.fault_code, r.received_at_utc
    FROM machine_readings r JOIN machines m ON m.machine_code = upper(trim(r.machine_code))
    WHERE r.status_code BETWEEN 0 AND 4
),
l AS (
    SELECT r.machine_id, r.recorded_at_utc, r.temperature_c, m.temp_alarm_c,
        CASE WHEN r.temperature_c >= m.temp_alarm_c THEN 'Alarm'
             WHEN r.temperature_c >= m.temp_warn_c THEN 'Warning' ELSE 'Normal' END AS level
    FROM r JOIN machines m ON m.machine_id = r.machine_id
)
SELECT machine_id, recorded_at_utc, temperature_c, level,
    CASE WHEN temp_alarm_c IS NULL OR temp_alarm_c <= 0 OR temperature_c IS NULL THEN 0.0
         ELSE least(greatest(CAST(temperature_c AS DOUBLE) / CAST(temp_alarm_c AS DOUBLE) * 100, 0), 100) END AS temperature_percent
FROM l WHERE level IN ('Alarm', 'Warning')
