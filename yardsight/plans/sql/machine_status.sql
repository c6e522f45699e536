-- Active machines with their latest reading, or NoData.
WITH r AS (
    SELECT DISTINCT m.machine_id,
        coalesce(r.recorded_at_utc, r.received_at_utc) AS recorded_at_utc,
        CAST(round_even(r.temperature_c, 1) AS DECIMAL(6,1)) AS temperature_c,
        CAST(r.status_code AS SMALLINT) AS status_code, r.cycle_count,
        CAST(r.fault_code AS SMALLINT) AS fault_code, r.received_at_utc
    FROM machine_readings r
    JOIN machines m ON m.machine_code = upper(trim(r.machine_code))
    WHERE r.status_code BETWEEN 0 AND 4
),
last AS (
    SELECT machine_id, arg_max({'rec': recorded_at_utc, 't': temperature_c, 's': status_code,
                                'c': cycle_count, 'f': fault_code},
                               {'a': recorded_at_utc, 'b': received_at_utc}) AS x
    FROM r GROUP BY machine_id
)
SELECT m.machine_id, m.machine_code, m.machine_type, l.location_code, m.temp_warn_c, m.temp_alarm_c,
    x.rec AS last_recorded_at_utc, x.t AS temperature_c,
    CASE WHEN x IS NULL THEN 'NoData' WHEN x.s = 0 THEN 'Offline' WHEN x.s = 1 THEN 'Idle'
         WHEN x.s = 2 THEN 'Running' WHEN x.s = 3 THEN 'Fault' WHEN x.s = 4 THEN 'Maintenance' END AS status_name,
    x.c AS cycle_count, x.f AS fault_code
FROM machines m
LEFT JOIN locations l ON l.location_id = m.location_id
LEFT JOIN last ON last.machine_id = m.machine_id
WHERE m.is_active
