-- Per UTC arrival day: events, distinct business days touched, late events, largest lag.
WITH ev AS (SELECT DISTINCT event_id, from_location_id, to_location_id, scanned_at_utc, received_at_utc FROM scan_events),
e AS (
    SELECT CAST(timezone('UTC', received_at_utc) AS DATE) AS arrival_date, count(*) AS events,
        count(*) FILTER (WHERE epoch_us(received_at_utc) - epoch_us(scanned_at_utc) > 3600000000) AS late_events,
        max((epoch_us(received_at_utc) - epoch_us(scanned_at_utc)) / 3.6e9) AS max_lag_hours
    FROM ev GROUP BY 1
),
t AS (
    SELECT CAST(timezone('UTC', ev.received_at_utc) AS DATE) AS arrival_date,
        count(DISTINCT CAST(timezone(CASE l.time_zone_id
            WHEN 'Central Standard Time' THEN 'America/Chicago'
            WHEN 'Mountain Standard Time' THEN 'America/Denver'
            WHEN 'Eastern Standard Time' THEN 'America/New_York'
            WHEN 'W. Europe Standard Time' THEN 'Europe/Berlin'
            WHEN 'AUS Eastern Standard Time' THEN 'Australia/Sydney' END, ev.scanned_at_utc) AS DATE)) AS affected_days
    FROM ev JOIN locations l ON l.location_id IN (ev.from_location_id, ev.to_location_id)
    GROUP BY 1
)
SELECT e.arrival_date, e.events, coalesce(t.affected_days, 0) AS affected_days, e.late_events, e.max_lag_hours
FROM e LEFT JOIN t USING (arrival_date)
