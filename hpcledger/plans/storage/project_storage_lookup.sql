-- uses: stored_quota_readings
SELECT project, system, storagepoint, min(ts) AS ts, arg_min(size, ts) AS size, arg_min(inodes, ts) AS inodes,
       max(ts) AS latest_ts, arg_max(size, ts) AS latest_size, arg_max(inodes, ts) AS latest_inodes
FROM stored_quota_readings
GROUP BY ALL
