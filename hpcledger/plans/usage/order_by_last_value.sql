-- uses: stored_usage
WITH dated AS (
    SELECT *, max(usage_date) OVER (PARTITION BY project, year, quarter) AS last_day FROM stored_usage
), valued AS (
    SELECT project, year, quarter, username, usage_date, usage_su,
           coalesce(max(usage_su) FILTER (usage_date = last_day)
               OVER (PARTITION BY project, year, quarter, username), 0) AS last_su
    FROM dated
)
SELECT *, (dense_rank() OVER (PARTITION BY project, year, quarter ORDER BY last_su DESC, username))::INTEGER AS rank
FROM valued
