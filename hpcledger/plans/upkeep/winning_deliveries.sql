-- uses: stored_usage, stored_scans, latest_jobs
SELECT 'user_usage' AS table_name, reading_id AS delivery_id, project, usage_date AS day, usage_su AS value
FROM stored_usage
UNION ALL
SELECT 'user_storage', reading_id, project, scandate, inodes FROM stored_scans
UNION ALL
SELECT 'jobs', record_id, project, ctime::DATE, walltime FROM latest_jobs
