-- uses: stored_quota_readings
WITH marked AS (
    SELECT *, size > size_quota OR inodes > inodes_quota AS is_over, lead(ts) OVER timeline AS next_ts,
           count(*) FILTER (size <= size_quota AND inodes <= inodes_quota) OVER timeline AS run_no
    FROM stored_quota_readings
    WINDOW timeline AS (PARTITION BY project, system, storagepoint ORDER BY ts)
)
SELECT project, system, storagepoint, min(ts) AS start_ts, max(ts) AS end_ts,
       last(next_ts ORDER BY ts) AS cleared_ts, count(*) AS n_readings,
       greatest(max(size - size_quota), 0) AS peak_excess_bytes,
       greatest(max(inodes - inodes_quota), 0) AS peak_excess_inodes
FROM marked
WHERE is_over
GROUP BY project, system, storagepoint, run_no
