-- uses: quota_scan
-- The stored rows, each with the file and line that it came from.
WITH RECURSIVE ordered AS (
    SELECT *, date_trunc('quarter', ts) AS period, row_number() OVER (
               PARTITION BY project, storagepoint, date_trunc('quarter', ts) ORDER BY ts, file_name, line_no) AS place
    FROM quota_scan
    WHERE verdict = 'ok'
), walk AS (
    SELECT project, storagepoint, period, place, ts, size_quota, inodes_quota, true AS kept
    FROM ordered
    WHERE place = 1
    UNION ALL
    SELECT project, storagepoint, period, place, ts, if(moved, size_quota, old_size),
           if(moved, inodes_quota, old_inodes), moved
    FROM (
        SELECT next.*, old.size_quota AS old_size, old.inodes_quota AS old_inodes,
               abs(next.size_quota - old_size) > greatest(1024, 1e-9 * greatest(next.size_quota, old_size))
               OR abs(next.inodes_quota - old_inodes) > greatest(1024, 1e-9 * greatest(next.inodes_quota, old_inodes))
                   AS moved
        FROM walk AS old
        JOIN ordered AS next ON next.project = old.project AND next.storagepoint = old.storagepoint
            AND next.period = old.period AND next.place = old.place + 1
    )
)
SELECT 'project_storage' AS fact, project, 'hpc1' AS system, storagepoint, NULL::VARCHAR AS scheme, ts, size, inodes,
       file_name, line_no
FROM ordered
QUALIFY row_number() OVER (PARTITION BY project, storagepoint, ts ORDER BY place DESC) = 1
UNION ALL
SELECT 'storage_grant', project, 'hpc1', storagepoint, 'Combined', ts::DATE::TIMESTAMP, size_quota, inodes_quota,
       file_name, line_no
FROM walk NATURAL JOIN (SELECT project, storagepoint, period, place, file_name, line_no FROM ordered)
WHERE kept
QUALIFY row_number() OVER (PARTITION BY project, storagepoint, ts::DATE ORDER BY place DESC) = 1
