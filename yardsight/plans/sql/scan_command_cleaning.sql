-- Request fields of each raw scanner command and its request error.
WITH c AS (
    SELECT command_seq, action, received_at_utc, scanned_at_utc,
        upper(regexp_replace(regexp_replace(coalesce(raw_tag, ''), '[\x00-\x1F\x7F-\x9F]', '', 'g'),
              '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS t,
        upper(trim(operator_badge)) AS b0,
        upper(trim(station_code)) AS station,
        nullif(upper(trim(location_code)), '') AS location,
        nullif(trim(reference), '') AS reference
    FROM scan_commands
),
d AS (
    SELECT *,
        left(CASE WHEN starts_with(t, 'LOC:') THEN substr(t, 5)
                  WHEN starts_with(t, 'BADGE:') THEN substr(t, 7) ELSE t END, 64) AS tag,
        trim(CASE WHEN starts_with(b0, 'BADGE:') THEN substr(b0, 7) ELSE b0 END) AS badge
    FROM c
)
SELECT command_seq, action, tag, badge, station, location, reference,
    coalesce(scanned_at_utc, received_at_utc) AS scanned_at,
    CASE WHEN tag = '' THEN 'TagId is required.'
         WHEN action = 'Receive' AND location IS NULL THEN 'LocationCode is required.'
         WHEN badge = '' THEN 'Badge number is required.'
         WHEN length(badge) > 20 THEN 'Badge number cannot be longer than 20 characters.'
         WHEN station = '' THEN 'StationCode is required.' END AS request_error
FROM d
