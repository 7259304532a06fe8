WITH printed AS (
    SELECT 'reserved' AS source, reading_id, reserved AS raw, 'SU' AS unit, 1000 AS base FROM scheme_readings
    UNION SELECT 'size_limit', reading_id, size_limit, 'B|IB', 1024 FROM quota_readings
    UNION SELECT 'inodes_limit', reading_id, inodes_limit, '', 1000 FROM quota_readings
)
SELECT source, reading_id, raw,
       CASE WHEN regexp_full_match(upper(raw), ' *\d+(\.\d+)? *[KMGTPEZY]?(' || unit || ')? *')
            THEN regexp_extract(raw, '[\d.]+')::DOUBLE * pow(base, coalesce(list_position(
                ['K', 'M', 'G', 'T', 'P', 'E', 'Z', 'Y'], regexp_extract(upper(raw), '[A-Z]')), 0)) END AS value,
       raw IS NOT NULL AND value IS NULL AS bad
FROM printed
