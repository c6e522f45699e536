-- Last time each station was seen by a first-time, request-valid command.
WITH c AS (
    SELECT command_seq, action, received_at_utc,
        upper(regexp_replace(regexp_replace(coalesce(raw_tag, ''), '[\x00-\x1F\x7F-\x9F]', '', 'g'),
              '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS t,
        upper(trim(operator_badge)) AS b0, upper(trim(station_code)) AS station,
        nullif(upper(trim(location_code)), '') AS location,
        command_seq = min(command_seq) OVER (PARTITION BY upper(trim(client_scan_id))) AS is_first
    FROM scan_commands
),
d AS (
    SELECT *,
        CASE WHEN starts_with(t, 'LOC:') THEN substr(t, 5) WHEN starts_with(t, 'BADGE:') THEN substr(t, 7) ELSE t END AS tag,
        trim(CASE WHEN starts_with(b0, 'BADGE:') THEN substr(b0, 7) ELSE b0 END) AS badge
    FROM c
),
v AS (
    SELECT * FROM d
    WHERE is_first AND tag <> '' AND NOT (action = 'Receive' AND location IS NULL)
      AND badge <> '' AND length(badge) <= 20 AND station <> ''
),
seen AS (
    SELECT s.station_id, max(v.received_at_utc) AS last_seen_at_utc, count(*) AS commands_seen
    FROM v JOIN stations s ON s.station_code = v.station AND s.is_active
    GROUP BY s.station_id
)
SELECT s.station_id, s.station_code, seen.last_seen_at_utc, coalesce(seen.commands_seen, 0) AS commands_seen
FROM stations s LEFT JOIN seen ON seen.station_id = s.station_id
