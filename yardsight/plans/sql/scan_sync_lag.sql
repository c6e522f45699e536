-- Delay between scan time and arrival per station (null station as its own row).
WITH ev AS (
    SELECT DISTINCT event_id, station_id,
        (epoch_us(received_at_utc) - epoch_us(scanned_at_utc)) / 1e6 AS lag
    FROM scan_events
)
SELECT ev.station_id, s.station_code, count(*) AS events, count(*) FILTER (WHERE lag > 3600) AS late_events,
    avg(lag) AS avg_lag_s, max(lag) AS max_lag_s
FROM ev LEFT JOIN stations s ON s.station_id = ev.station_id
GROUP BY ev.station_id, s.station_code
