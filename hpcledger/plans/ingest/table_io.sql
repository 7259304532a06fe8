-- uses: stored_usage, stored_scans, latest_jobs
SELECT table_name, year, quarter, count(*) AS n_rows, min(day) AS first_date, max(day) AS last_date,
       coalesce(sum(amount), 0) AS total
FROM (
    SELECT 'user_usage' AS table_name, year, quarter, usage_date AS day, usage_su AS amount FROM stored_usage
    UNION ALL SELECT 'user_storage', year, quarter, scandate, inodes FROM stored_scans
    UNION ALL SELECT 'jobs', year, 'all', ctime::DATE, ncpus FROM latest_jobs
)
GROUP BY ALL
