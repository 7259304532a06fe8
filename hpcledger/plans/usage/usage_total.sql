-- uses: stored_usage
SELECT year, quarter, usage_date, coalesce(sum(usage_su), 0) / 1000 AS ksu,
       count(DISTINCT username) AS n_users, count(DISTINCT project) AS n_projects
FROM stored_usage
GROUP BY ALL
