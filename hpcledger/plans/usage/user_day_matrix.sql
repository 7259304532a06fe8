-- uses: stored_usage, chart_labels
SELECT project, year, quarter, usage_date, username, name,
       (dense_rank() OVER (PARTITION BY project, year, quarter ORDER BY name, username))::INTEGER AS column_no,
       coalesce(usage_su, 0) AS usage_su
FROM (SELECT DISTINCT project, year, quarter, username FROM stored_usage)
JOIN (SELECT DISTINCT project, year, quarter, usage_date FROM stored_usage) USING (project, year, quarter)
JOIN chart_labels USING (username)
LEFT JOIN stored_usage USING (project, year, quarter, username, usage_date)
