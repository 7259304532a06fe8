-- The quarantine table. How a refused scan entry or job is shown is open, so their raw text is null here.
-- uses: account_lines, quota_lines, file_report_scan, jobs_scan
SELECT * FROM (
    SELECT 'account' AS feed, file_name, line_no::VARCHAR AS position, verdict AS reason, line AS raw
    FROM account_lines
    UNION ALL SELECT 'quota', file_name, line_no::VARCHAR, verdict, line FROM quota_lines
    UNION ALL SELECT 'scan', file_name, position::VARCHAR, verdict, NULL FROM file_report_scan
    UNION ALL SELECT 'jobs', file_name, job_key, verdict, NULL FROM jobs_scan
)
WHERE reason <> 'ok'
