-- uses: stored_usage, chart_labels
SELECT year, quarter, username, name, usage_date,
       sum(usage_su) AS usage_su, sum(usage_wall) AS usage_wall, sum(usage_cpu) AS usage_cpu
FROM stored_usage JOIN chart_labels USING (username)
GROUP BY ALL
