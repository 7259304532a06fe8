-- uses: current_usage_grant
SELECT project, year, quarter, sum(allocation) AS grant_su FROM current_usage_grant GROUP BY ALL
