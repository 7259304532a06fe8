-- uses: over_quota_episodes
SELECT project, system, storagepoint, ts, start_ts AS since_ts, size > size_quota AS over_size,
       inodes > inodes_quota AS over_inodes
FROM over_quota_episodes JOIN stored_quota_readings USING (project, system, storagepoint)
WHERE cleared_ts IS NULL AND ts = end_ts
