-- uses: account_ingest, quota_ingest, file_report_ingest, jobs_ingest
WITH facts AS (
    SELECT fact, project, member, usage_date::TIMESTAMP AS ts, value, NULL::BIGINT AS size FROM account_ingest
    UNION ALL SELECT fact, project, storagepoint, ts, NULL, size FROM quota_ingest
    UNION ALL SELECT 'user_storage', project, storagepoint, scandate, NULL, size FROM file_report_ingest
    UNION ALL SELECT 'job', project, jobid, ctime, NULL, NULL FROM jobs_ingest
), marked AS (
    SELECT *, ts = max(ts) OVER (PARTITION BY fact, project, member, date_trunc('quarter', ts)) AS is_latest
    FROM facts
)
SELECT project, year(ts)::INTEGER AS year, 'q' || quarter(ts) AS quarter,
       sum(value) FILTER (is_latest AND fact = 'project_usage') AS used_su,
       sum(value) FILTER (is_latest AND fact = 'usage_grant') AS grant_su,
       (sum(size) FILTER (is_latest AND fact = 'project_storage'))::BIGINT AS storage_bytes,
       (sum(size) FILTER (is_latest AND fact = 'storage_grant'))::BIGINT AS quota_bytes,
       (sum(size) FILTER (is_latest AND fact = 'user_storage'))::BIGINT AS scanned_bytes,
       count(*) FILTER (fact = 'job') AS n_jobs
FROM marked
GROUP BY ALL
