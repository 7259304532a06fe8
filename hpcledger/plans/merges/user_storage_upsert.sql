-- uses: stored_scans
SELECT project, username, system, storagepoint, folder, scandate, year, quarter, size, inodes, reading_id
FROM stored_scans
