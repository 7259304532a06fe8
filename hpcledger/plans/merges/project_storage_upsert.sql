-- uses: stored_quota_readings
SELECT project, system, storagepoint, ts, year, quarter, size, inodes, reading_id FROM stored_quota_readings
