-- Kind and normalised value of every raw scanned code.
WITH c AS (
    SELECT command_seq,
        upper(regexp_replace(regexp_replace(coalesce(raw_tag, ''), '[\x00-\x1F\x7F-\x9F]', '', 'g'),
              '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS t
    FROM scan_commands
),
k AS (
    SELECT command_seq,
        CASE WHEN t = '' THEN 'Empty'
             WHEN starts_with(t, 'LOC:') THEN CASE WHEN regexp_full_match(substr(t, 5), '[A-Z0-9][A-Z0-9\-]{0,19}') THEN 'Location' ELSE 'Invalid' END
             WHEN starts_with(t, 'BADGE:') THEN CASE WHEN regexp_full_match(substr(t, 7), '[A-Z0-9][A-Z0-9\-]{0,19}') THEN 'Badge' ELSE 'Invalid' END
             WHEN regexp_full_match(t, '[0-9A-F]{24}') OR regexp_full_match(t, '[A-Z0-9][A-Z0-9\-]{2,31}') THEN 'ItemTag'
             ELSE 'Invalid' END AS kind,
        CASE WHEN starts_with(t, 'LOC:') THEN substr(t, 5)
             WHEN starts_with(t, 'BADGE:') THEN substr(t, 7) ELSE t END AS value
    FROM c
)
SELECT command_seq, kind, value, kind = 'ItemTag' AND regexp_full_match(value, '[0-9A-F]{24}') AS is_rfid
FROM k
