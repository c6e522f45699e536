-- All dashboard measures for every site and month; each cell compares its members with every row.
WITH cal AS (
    {calendar_dim}
),
roll AS (
    {fact_daily_movement}
),
inv AS (
    {current_inventory}
),
dlv AS (
    {deliveries_view}
),
sty AS (
    {location_stays}
),
hrs AS (
    {machine_hourly}
),
c AS (
    SELECT * FROM (SELECT site_code FROM locations UNION SELECT NULL UNION SELECT 'ALL') s,
        (SELECT year_month FROM cal UNION SELECT NULL UNION SELECT 'ALL') m
),
mov AS (
    SELECT r.*, l.site_code, d.year_month, d.date,
        receipts + check_ins + check_outs + moves_in + truck_loads + truck_deliveries AS scans
    FROM roll r LEFT JOIN locations l USING (location_id) LEFT JOIN cal d USING (date_key)
),
stock AS (SELECT i.*, l.site_code FROM inv i LEFT JOIN locations l USING (location_id)),
trip AS (SELECT v.*, d.year_month FROM dlv v LEFT JOIN cal d ON d.date_key = v.departed_date_key),
stay AS (
    SELECT s.*, l.site_code, l.location_type, d.year_month, CAST(dwell_hours AS DOUBLE) AS hours
    FROM sty s LEFT JOIN locations l USING (location_id) LEFT JOIN cal d ON d.date_key = s.arrival_date_key
),
hour AS (
    SELECT h.*, m.temp_warn_c, l.site_code, d.year_month
    FROM hrs h LEFT JOIN machines m USING (machine_id) LEFT JOIN locations l ON l.location_id = m.location_id
    LEFT JOIN cal d USING (date_key)
),
rejected AS (
    SELECT e.resolved_at_utc, l.site_code, d.year_month
    FROM scan_exceptions e LEFT JOIN locations l USING (location_id)
    LEFT JOIN cal d ON d.date = CAST(timezone('America/Chicago', e.occurred_at_utc) AS DATE)
),
a AS (
    SELECT c.site_code, c.year_month, nullif(count(*) FILTER (WHERE status = 'InYard'), 0) AS items_in_yard,
        sum(weight_tons) FILTER (WHERE status = 'InYard') AS tons_on_hand,
        nullif(count(*) FILTER (WHERE status = 'InYard' AND days_since_last_move >= 30), 0) AS items_overdue_30d,
        avg(days_since_last_move) FILTER (WHERE status = 'InYard') AS avg_days_since_move,
        nullif(count(*) FILTER (WHERE status = 'InTransit'), 0) AS items_in_transit
    FROM c JOIN stock ON (c.site_code = 'ALL' OR c.site_code IS NOT DISTINCT FROM stock.site_code) GROUP BY ALL
),
b AS (
    SELECT c.site_code, c.year_month, sum(capacity_tons) AS capacity_tons
    FROM c JOIN locations ON (c.site_code = 'ALL' OR c.site_code IS NOT DISTINCT FROM locations.site_code) GROUP BY ALL
),
m AS (
    SELECT c.site_code, c.year_month, sum(scans) AS scans, sum(receipts) AS receipts, sum(check_outs) AS check_outs,
        sum(check_ins) AS check_ins, sum(moves_in) AS moves, sum(truck_loads + truck_deliveries) AS truck_movements,
        sum(inbound_tons) AS inbound_tons, sum(outbound_tons) AS outbound_tons
    FROM c JOIN mov ON (c.site_code = 'ALL' OR c.site_code IS NOT DISTINCT FROM mov.site_code)
        AND (c.year_month = 'ALL' OR c.year_month IS NOT DISTINCT FROM mov.year_month) GROUP BY ALL
),
own AS (SELECT c.site_code, c.year_month, cal.date FROM c JOIN cal ON c.year_month IN ('ALL', cal.year_month)),
day AS (
    SELECT s.site_code, mov.date, sum(scans) AS scans
    FROM (SELECT DISTINCT site_code FROM c) s JOIN mov ON s.site_code IN ('ALL', mov.site_code) GROUP BY ALL
),
prior AS (
    SELECT own.site_code, own.year_month, sum(day.scans) AS scans
    FROM own JOIN day ON day.site_code = own.site_code AND day.date = own.date - 7 GROUP BY ALL
),
recent AS (
    SELECT o.site_code, o.year_month, avg(day.scans) AS scans
    FROM (SELECT site_code, year_month, max(date) AS last FROM own GROUP BY ALL) o
    JOIN day ON day.site_code = o.site_code AND day.date BETWEEN o.last - 6 AND o.last AND day.scans > 0 GROUP BY ALL
),
d AS (
    SELECT c.site_code, c.year_month, count(*) AS delivery_count, avg(transit_minutes) AS avg_transit_minutes,
        sum(weight_tons) AS tons_delivered
    FROM c JOIN trip ON (c.year_month = 'ALL' OR c.year_month IS NOT DISTINCT FROM trip.year_month) GROUP BY ALL
),
s AS (
    SELECT c.site_code, c.year_month, avg(hours) FILTER (WHERE NOT is_open) AS avg_dwell_hours,
        quantile_cont(hours, 0.9) FILTER (WHERE NOT is_open) AS p90_dwell_hours,
        nullif(count(*) FILTER (WHERE is_open), 0) AS items_waiting,
        avg(hours) FILTER (WHERE NOT is_open AND location_type IN ('Dock', 'Bay', 'Staging', 'Quarantine')) AS process_dwell_hours
    FROM c JOIN stay ON (c.site_code = 'ALL' OR c.site_code IS NOT DISTINCT FROM stay.site_code)
        AND (c.year_month = 'ALL' OR c.year_month IS NOT DISTINCT FROM stay.year_month) GROUP BY ALL
),
h AS (
    SELECT c.site_code, c.year_month,
        CAST(sum(avg_temperature_c * samples) AS DOUBLE) / sum(samples) FILTER (WHERE avg_temperature_c IS NOT NULL) AS avg_temperature_c,
        max(max_temperature_c) AS max_temperature_c,
        CAST(sum(running_pct * samples) AS DOUBLE) / sum(samples) / 100 AS running_share,
        CAST(sum(fault_samples) AS DOUBLE) / sum(samples) AS fault_share,
        nullif(count(*) FILTER (WHERE coalesce(max_temperature_c, 0) >= coalesce(temp_warn_c, 0)), 0) AS hours_over_warning
    FROM c JOIN hour ON (c.site_code = 'ALL' OR c.site_code IS NOT DISTINCT FROM hour.site_code)
        AND (c.year_month = 'ALL' OR c.year_month IS NOT DISTINCT FROM hour.year_month) GROUP BY ALL
),
e AS (
    SELECT c.site_code, c.year_month, count(*) AS exceptions,
        nullif(count(*) FILTER (WHERE resolved_at_utc IS NULL), 0) AS open_exceptions
    FROM c JOIN rejected ON (c.site_code = 'ALL' OR c.site_code IS NOT DISTINCT FROM rejected.site_code)
        AND (c.year_month = 'ALL' OR c.year_month IS NOT DISTINCT FROM rejected.year_month) GROUP BY ALL
)
SELECT c.site_code, c.year_month, items_in_yard, tons_on_hand, capacity_tons,
    CAST(tons_on_hand AS DOUBLE) / capacity_tons AS utilization, items_overdue_30d, avg_days_since_move, items_in_transit,
    m.scans, receipts, check_outs, check_ins, moves, truck_movements, inbound_tons, outbound_tons,
    inbound_tons - outbound_tons AS net_tons, recent.scans AS scans_7day_avg,
    (coalesce(m.scans, 0) - prior.scans) / CAST(nullif(prior.scans, 0) AS DOUBLE) AS scans_vs_prior_week,
    delivery_count, avg_transit_minutes, tons_delivered, avg_dwell_hours, p90_dwell_hours, items_waiting,
    process_dwell_hours, avg_temperature_c, max_temperature_c, running_share, fault_share, hours_over_warning,
    exceptions, open_exceptions, exceptions / CAST(coalesce(m.scans, 0) + exceptions AS DOUBLE) AS exception_rate
FROM c
LEFT JOIN a ON a.site_code IS NOT DISTINCT FROM c.site_code AND a.year_month IS NOT DISTINCT FROM c.year_month
LEFT JOIN b ON b.site_code IS NOT DISTINCT FROM c.site_code AND b.year_month IS NOT DISTINCT FROM c.year_month
LEFT JOIN m ON m.site_code IS NOT DISTINCT FROM c.site_code AND m.year_month IS NOT DISTINCT FROM c.year_month
LEFT JOIN prior ON prior.site_code IS NOT DISTINCT FROM c.site_code AND prior.year_month IS NOT DISTINCT FROM c.year_month
LEFT JOIN recent ON recent.site_code IS NOT DISTINCT FROM c.site_code AND recent.year_month IS NOT DISTINCT FROM c.year_month
LEFT JOIN d ON d.site_code IS NOT DISTINCT FROM c.site_code AND d.year_month IS NOT DISTINCT FROM c.year_month
LEFT JOIN s ON s.site_code IS NOT DISTINCT FROM c.site_code AND s.year_month IS NOT DISTINCT FROM c.year_month
LEFT JOIN h ON h.site_code IS NOT DISTINCT FROM c.site_code AND h.year_month IS NOT DISTINCT FROM c.year_month
LEFT JOIN e ON e.site_code IS NOT DISTINCT FROM c.site_code AND e.year_month IS NOT DISTINCT FROM c.year_month
