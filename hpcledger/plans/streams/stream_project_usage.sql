-- uses: stored_usage
SELECT project, usage_date, count(*) AS n_users, sum(usage_su) / 1000 AS ksu FROM stored_usage GROUP BY ALL
