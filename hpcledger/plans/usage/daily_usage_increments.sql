-- uses: stored_usage
SELECT project, username, usage_date, usage_su, usage_su - lag(usage_su, 1, 0) OVER timeline AS spent_su,
       (usage_date - coalesce(lag(usage_date) OVER timeline, date_trunc('quarter', usage_date)::DATE - 1))::INTEGER
           AS n_days,
       spent_su / n_days AS su_per_day
FROM stored_usage
WHERE usage_su IS NOT NULL
WINDOW timeline AS (PARTITION BY project, username, year, quarter ORDER BY usage_date)
