-- Every time, duration and size that is printed in a job entry, with its value unless it is malformed.
-- uses: job_entries
WITH printed AS (
    SELECT file_name, job_key, field.name, field.kind, entry ->> field.path AS raw
    FROM job_entries, (VALUES
        ('ctime', 'time', '$.ctime'), ('qtime', 'time', '$.qtime'),
        ('mtime', 'time', '$.mtime'), ('stime', 'time', '$.stime'),
        ('maxwalltime', 'duration', '$.Resource_List.walltime'), ('maxmem', 'size', '$.Resource_List.mem'),
        ('walltime', 'duration', '$.resources_used.walltime'), ('mem', 'size', '$.resources_used.mem'),
        ('cputime', 'duration', '$.resources_used.cput')) AS field(name, kind, path)
), split AS (
    SELECT *, [try_cast(part AS HUGEINT) FOR part IN string_split(raw, ':')] AS clock,
           regexp_extract(raw, '[\d.]+') AS number,
           list_position(['K', 'M', 'G', 'T', 'P', 'E', 'Z', 'Y'], regexp_extract(upper(raw), '[A-Z]')) AS place
    FROM printed
    WHERE raw IS NOT NULL
)
SELECT file_name, job_key, name, kind, raw,
       CASE WHEN kind = 'time' AND regexp_full_match(
                raw, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2}  ?\d\d? \d\d:\d\d:\d\d \d{4}')
            THEN try_strptime(raw[5:], '%b %d %H:%M:%S %Y') END AS ts,
       CASE WHEN kind = 'duration' AND regexp_full_match(raw, '\d+:\d+:\d+')
            THEN try_cast(clock[1] * 3600 + clock[2] * 60 + clock[3] AS BIGINT)
            WHEN kind = 'size' AND regexp_full_match(raw, '(?i) *\d+(\.\d+)? *[KMGTPEZY]?B? *')
            THEN CASE WHEN place IS NULL THEN try_cast(split_part(number, '.', 1) AS BIGINT)
                      ELSE try_cast(floor(number::DOUBLE * pow(1024, place)) AS BIGINT) END END AS amount
FROM split
