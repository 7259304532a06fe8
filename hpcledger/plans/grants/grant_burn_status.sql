-- uses: project_days, project_grants, calendar
SELECT project, year, quarter, day AS as_of, used_su, grant_su,
       (day - start_date) * grant_su / (end_date - start_date) AS ideal_su,
       used_su / nullif(grant_su, 0) AS used_share, used_su / nullif(ideal_su, 0) AS pace
FROM (
    SELECT project, year, quarter, max(usage_date) AS day, arg_max(used_su, usage_date) AS used_su
    FROM project_days
    GROUP BY ALL
)
JOIN calendar USING (year, quarter, day)
LEFT JOIN project_grants USING (project, year, quarter)
