-- uses: stored_usage
SELECT project, year, quarter, usage_date, coalesce(sum(usage_su), 0) AS used_su FROM stored_usage GROUP BY ALL
