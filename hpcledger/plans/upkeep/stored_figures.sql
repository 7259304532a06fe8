-- uses: user_usage_upsert, scheme_usage_upsert, project_usage_upsert, project_storage_upsert, user_storage_upsert
-- uses: usage_grant_changes, storage_grant_changes, jobs_upsert
-- Every stored row with the rest of its key, its measures, and the figure that is totalled.
SELECT 'user_usage' AS table_name, project, year, quarter, [username, usage_date::VARCHAR] AS rest_of_key,
       [usage_cpu, usage_wall, usage_su, efficiency] AS fractions, []::BIGINT[] AS counts, usage_su AS figure
FROM user_usage_upsert
UNION ALL
SELECT 'scheme_usage', project, year, quarter, [system, scheme, usage_date::VARCHAR], [usage_su], [], usage_su
FROM scheme_usage_upsert
UNION ALL
SELECT 'project_usage', project, year, quarter, [system, queue, usage_date::VARCHAR],
       [usage_cpu, usage_wall, usage_su], [], usage_su
FROM project_usage_upsert
UNION ALL
SELECT 'project_storage', project, year, quarter, [system, storagepoint, ts::VARCHAR], [], [size, inodes], inodes
FROM project_storage_upsert
UNION ALL
SELECT 'user_storage', project, year, quarter, [username, system, storagepoint, folder, scandate::VARCHAR], [],
       [size, inodes], inodes
FROM user_storage_upsert
UNION ALL
SELECT 'usage_grants', project, year, quarter, [system, scheme, grant_date::VARCHAR], [allocation], [], allocation
FROM usage_grant_changes
UNION ALL
SELECT 'storage_grants', project, year, quarter, [system, storagepoint, grant_date::VARCHAR], [], [capacity, inodes],
       inodes
FROM storage_grant_changes
UNION ALL
SELECT 'jobs', project, year, 'q' || quarter(ctime), [jobid], [], [], walltime
FROM jobs_upsert
