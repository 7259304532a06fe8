-- uses: stored_scans
WITH scans AS (
    SELECT DISTINCT project, system, storagepoint, scandate AS day FROM stored_scans
), holdings AS (
    SELECT project, system, storagepoint, username, folder, scandate, size, inodes
    FROM stored_scans
    QUALIFY scandate = max(scandate) OVER (PARTITION BY project, system, storagepoint)
), compared AS (
    SELECT holdings.*, day, max(day) FILTER (reading_id IS NULL) OVER (
               PARTITION BY project, system, storagepoint, username, folder) AS last_break
    FROM holdings
    JOIN scans USING (project, system, storagepoint)
    LEFT JOIN (SELECT * EXCLUDE (scandate), scandate AS day FROM stored_scans)
        USING (project, system, storagepoint, username, folder, day, size, inodes)
), runs AS (
    SELECT * EXCLUDE (day, last_break), min(day) AS unchanged_since
    FROM compared
    WHERE last_break IS NULL OR day > last_break
    GROUP BY ALL
)
SELECT *, (scandate - unchanged_since)::INTEGER AS idle_days,
       (SELECT max(ctime)::DATE FROM job_records WHERE username = runs.username) AS last_job_date
FROM runs
WHERE size > 0 AND scandate - unchanged_since >= 90
