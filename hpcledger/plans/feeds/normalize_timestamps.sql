-- uses: log_lines, job_values, file_report_scan
SELECT source, raw, ts, ts IS NULL AS bad, count(*) AS n
FROM (
    SELECT 'log' AS source, line AS raw, CASE WHEN NOT is_banner THEN ts END AS ts FROM log_lines WHERE is_stamp
    UNION ALL
    SELECT 'job', raw, ts FROM job_values WHERE kind = 'time'
    UNION ALL
    SELECT 'scan', scan_time, CASE WHEN regexp_full_match(
               scan_time, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?')
           THEN try_cast(regexp_extract(scan_time, '.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP) END
    FROM file_report_scan WHERE scan_time IS NOT NULL
)
GROUP BY ALL
