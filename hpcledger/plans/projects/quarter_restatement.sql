WITH closing AS (
    WITH scheme_readings AS (FROM scheme_readings WHERE date_trunc('quarter', received_at) <= usage_date),
         usage_readings AS (FROM usage_readings WHERE date_trunc('quarter', received_at) <= usage_date),
         quota_readings AS (FROM quota_readings WHERE date_trunc('quarter', received_at) <= ts),
         job_records AS (
             SELECT job_records.* REPLACE (number || jobid AS jobid)
             FROM job_records JOIN range(1, 5) AS closes(number)
                 ON received_at < date_trunc('year', ctime) + to_months(3 * number::INTEGER)
             QUALIFY quarter(ctime) = number AND row_number() OVER (
                 PARTITION BY job_records.jobid, year(ctime), number ORDER BY mtime DESC, record_id DESC) = 1
         )
    FROM <<project_quarter_summary>>
), figures AS (
    SELECT is_final, project, year, quarter,
           unnest(['grant_su', 'used_su', 'storage_bytes', 'n_jobs', 'core_hours']) AS measure,
           unnest([grant_su, used_su, storage_bytes, n_jobs, core_hours]) AS value
    FROM (SELECT *, false AS is_final FROM closing UNION ALL SELECT *, true FROM <<project_quarter_summary>>)
)
SELECT project, year, quarter, measure, max(value) FILTER (NOT is_final) AS closing_value,
       max(value) FILTER (is_final) AS final_value
FROM figures
GROUP BY ALL
HAVING (closing_value IS NULL) != (final_value IS NULL) OR abs(closing_value - final_value) > 0.0001
