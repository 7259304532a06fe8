-- uses: stored_scans
WITH last_scans AS (
    SELECT *, sum(size) OVER (PARTITION BY project, system, storagepoint, scandate) AS scan_size
    FROM stored_scans
    QUALIFY scandate = max(scandate) OVER (PARTITION BY project, system, storagepoint)
)
SELECT project, system, storagepoint, username, scandate, count(*) AS n_folders, sum(size)::BIGINT AS size,
       sum(inodes)::BIGINT AS inodes, sum(size) / nullif(max(scan_size), 0) AS size_share
FROM last_scans ANTI JOIN host_users USING (username)
GROUP BY ALL
