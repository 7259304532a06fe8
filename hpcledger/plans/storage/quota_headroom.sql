SELECT project, system, storagepoint, ts::DATE AS day, size, size_quota, size_quota - size AS free_bytes,
       inodes_quota - inodes AS free_inodes, size / nullif(size_quota, 0) AS size_share,
       inodes / nullif(inodes_quota, 0) AS inodes_share
FROM quota_readings
QUALIFY row_number() OVER (PARTITION BY project, system, storagepoint, day ORDER BY ts DESC, reading_id DESC) = 1
