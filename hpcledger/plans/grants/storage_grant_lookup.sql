-- uses: storage_grant_changes
SELECT project, system, storagepoint, year, quarter,
       min(grant_date) AS grant_date, arg_min(capacity, grant_date) AS capacity,
       arg_min(inodes, grant_date) AS inodes, max(grant_date) AS latest_date,
       arg_max(capacity, grant_date) AS latest_capacity, arg_max(inodes, grant_date) AS latest_inodes
FROM storage_grant_changes
GROUP BY ALL
