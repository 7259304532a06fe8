-- Every user of a space and quarter on every date it was scanned, with 0 where the scan didn't find them.
-- uses: stored_scans
SELECT project, system, storagepoint, year, quarter, username, scandate,
       coalesce(sum(size), 0)::BIGINT AS size, coalesce(sum(inodes), 0)::BIGINT AS inodes
FROM (SELECT DISTINCT project, system, storagepoint, year, quarter, username FROM stored_scans)
JOIN (SELECT DISTINCT project, system, storagepoint, year, quarter, scandate FROM stored_scans)
    USING (project, system, storagepoint, year, quarter)
LEFT JOIN stored_scans USING (project, system, storagepoint, year, quarter, username, scandate)
GROUP BY ALL
