-- uses: project_usage_upsert, usage_grant_changes, stored_quota_readings, storage_grant_changes
-- uses: stored_scans, latest_jobs
WITH facts AS (
    SELECT 'used' AS fact, project, system, queue AS member, usage_date::TIMESTAMP AS ts, usage_su AS su,
           NULL::BIGINT AS size
    FROM project_usage_upsert
    UNION ALL SELECT 'granted', project, system, scheme, grant_date, allocation, NULL FROM usage_grant_changes
    UNION ALL SELECT 'held', project, system, storagepoint, ts, NULL, size FROM stored_quota_readings
    UNION ALL SELECT 'quota', project, system, storagepoint, grant_date, NULL, capacity FROM storage_grant_changes
    UNION ALL SELECT 'scanned', project, system, storagepoint, scandate, NULL, size FROM stored_scans
    UNION ALL SELECT 'job', project, NULL, jobid, ctime, NULL, NULL FROM latest_jobs
), marked AS (
    SELECT *, ts = max(ts) OVER (PARTITION BY fact, project, system, member, date_trunc('quarter', ts)) AS is_latest
    FROM facts
)
SELECT project, year(ts)::INTEGER AS year, 'q' || quarter(ts) AS quarter,
       sum(su) FILTER (is_latest AND fact = 'used') AS used_su,
       sum(su) FILTER (is_latest AND fact = 'granted') AS grant_su,
       (sum(size) FILTER (is_latest AND fact = 'held'))::BIGINT AS storage_bytes,
       (sum(size) FILTER (is_latest AND fact = 'quota'))::BIGINT AS quota_bytes,
       (sum(size) FILTER (is_latest AND fact = 'scanned'))::BIGINT AS scanned_bytes,
       count(*) FILTER (fact = 'job') AS n_jobs
FROM marked
GROUP BY ALL
