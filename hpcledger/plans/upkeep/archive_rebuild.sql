-- uses: account_facts, quota_facts, scan_facts, job_facts
WITH files AS (
    SELECT 'account' AS feed, file_name, content FROM account_logs
    UNION ALL SELECT 'quota', file_name, content FROM quota_logs
    UNION ALL SELECT 'scan', file_name, content FROM scan_files
    UNION ALL SELECT 'jobs', file_name, content FROM job_dumps
), events AS (
    SELECT 'account' AS feed, file_name, verdict FROM account_lines
    UNION ALL SELECT 'quota', file_name, verdict FROM quota_scan
    UNION ALL SELECT 'scan', file_name, verdict FROM file_report_scan
    UNION ALL SELECT 'jobs', file_name, verdict FROM jobs_scan
    UNION ALL SELECT 'account', file_name, 'stored' FROM account_facts WHERE fact != 'usage_grant'
    UNION ALL SELECT 'quota', file_name, 'stored' FROM quota_facts WHERE fact != 'storage_grant'
    UNION ALL SELECT 'scan', file_name, 'stored' FROM scan_facts
    UNION ALL SELECT 'jobs', file_name, 'stored' FROM job_facts
)
SELECT feed, file_name, n_bytes, sha256, count(*) FILTER (verdict = 'ok') AS n_accepted,
       count(*) FILTER (verdict NOT IN ('ok', 'stored')) AS n_refused, count(*) FILTER (verdict = 'stored') AS n_stored
FROM (SELECT feed, file_name, strlen(content) AS n_bytes, sha256(content) AS sha256 FROM files)
LEFT JOIN events USING (feed, file_name)
GROUP BY ALL
