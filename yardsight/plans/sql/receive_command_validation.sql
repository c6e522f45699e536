-- Request validation of Receive commands with derived length and weight.
WITH c AS (
    SELECT command_seq, pieces, length_ft, product_code, trim(heat_number) AS heat,
        upper(regexp_replace(regexp_replace(coalesce(raw_tag, ''), '[\x00-\x1F\x7F-\x9F]', '', 'g'),
              '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS t
    FROM scan_commands WHERE action = 'Receive'
),
d AS (
    SELECT c.*, left(CASE WHEN starts_with(t, 'LOC:') THEN substr(t, 5) WHEN starts_with(t, 'BADGE:') THEN substr(t, 7) ELSE t END, 64) AS tag,
        p.nominal_length_ft, p.weight_lbs_per_ft
    FROM c LEFT JOIN products p ON upper(trim(p.product_code)) = upper(trim(c.product_code))
),
l AS (SELECT *, CAST(coalesce(length_ft, pieces * nominal_length_ft) AS DECIMAL(9,2)) AS total_length_ft FROM d)
SELECT command_seq, tag, heat,
    CASE WHEN pieces IS NULL OR pieces <= 0 THEN 'Pieces must be greater than zero.'
         WHEN tag = '' THEN 'TagId is required.'
         WHEN product_code IS NULL OR trim(product_code) = '' THEN 'ProductCode is required.'
         WHEN heat IS NULL OR heat = '' THEN 'HeatNumber is required.'
         WHEN length(tag) > 32 THEN 'TagId cannot be longer than 32 characters.'
         WHEN length_ft IS NOT NULL AND length_ft <= 0 THEN 'TotalLengthFt must be greater than zero.' END AS error,
    total_length_ft,
    CAST(round(total_length_ft * weight_lbs_per_ft, 2) AS DECIMAL(12,2)) AS weight_lbs
FROM l
