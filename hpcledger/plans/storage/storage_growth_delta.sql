-- uses: scan_cells
SELECT project, system, storagepoint, year, quarter, username, min(scandate) AS first_scan, max(scandate) AS last_scan,
       arg_min(size, scandate) AS first_size, arg_max(size, scandate) AS last_size,
       arg_max(size, scandate) - arg_min(size, scandate) AS size_change,
       arg_max(inodes, scandate) - arg_min(inodes, scandate) AS inodes_change
FROM scan_cells
GROUP BY ALL
