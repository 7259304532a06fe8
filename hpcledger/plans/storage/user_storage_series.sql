-- uses: stored_scans
SELECT project, username, system, storagepoint, year, quarter, scandate,
       (row_number() OVER (
           PARTITION BY project, username, system, storagepoint, year, quarter ORDER BY scandate))::INTEGER AS point_no,
       sum(size)::BIGINT AS size
FROM stored_scans
GROUP BY project, username, system, storagepoint, year, quarter, scandate
