-- uses: project_grants, project_days, stored_quota_readings, latest_jobs
WITH used AS (
    SELECT project, year, quarter, arg_max(used_su, usage_date) AS used_su FROM project_days GROUP BY ALL
), closing AS (
    SELECT project, year, quarter, system, storagepoint, arg_max(size, ts) AS size
    FROM stored_quota_readings
    GROUP BY ALL
), held AS (
    SELECT project, year, quarter, sum(size)::BIGINT AS storage_bytes FROM closing GROUP BY ALL
), ran AS (
    SELECT project, year, quarter, count(*) AS jobs, sum(core_seconds) AS seconds FROM latest_jobs GROUP BY ALL
)
SELECT project, year, quarter, grant_su, used_su, storage_bytes, coalesce(jobs, 0) AS n_jobs,
       coalesce(seconds, 0) / 3600 AS core_hours
FROM project_grants
FULL JOIN used USING (project, year, quarter)
FULL JOIN held USING (project, year, quarter)
FULL JOIN ran USING (project, year, quarter)
