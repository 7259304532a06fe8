-- uses: stored_scans, stored_quota_readings
SELECT scan.*, ts AS quota_ts, size - scan_size AS size_gap, inodes - scan_inodes AS inodes_gap
FROM (
    SELECT project, system, storagepoint, scandate, sum(size)::BIGINT AS scan_size, sum(inodes)::BIGINT AS scan_inodes
    FROM stored_scans
    GROUP BY ALL
) AS scan
ASOF LEFT JOIN stored_quota_readings AS reading
    ON scan.project = reading.project AND scan.system = reading.system
    AND scan.storagepoint = reading.storagepoint AND scandate + INTERVAL 1 DAY > ts
