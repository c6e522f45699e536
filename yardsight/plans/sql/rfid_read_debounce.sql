-- RFID reads kept after collapsing repeats of a tag at a station within 10 seconds.
WITH c AS (
    SELECT command_seq, coalesce(scanned_at_utc, received_at_utc) AS scanned_at,
        upper(trim(station_code)) AS station,
        upper(regexp_replace(regexp_replace(coalesce(raw_tag, ''), '[\x00-\x1F\x7F-\x9F]', '', 'g'),
              '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS t
    FROM scan_commands
),
r AS (SELECT command_seq, t AS tag, station, scanned_at FROM c WHERE regexp_full_match(t, '[0-9A-F]{24}')),
o AS (SELECT *, lag(scanned_at) OVER (PARTITION BY tag, station ORDER BY scanned_at, command_seq) AS prev FROM r)
SELECT command_seq, tag, station, scanned_at FROM o
WHERE prev IS NULL OR epoch_us(scanned_at) - epoch_us(prev) > 10000000
