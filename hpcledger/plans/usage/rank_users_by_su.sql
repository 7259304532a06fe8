-- uses: stored_usage
SELECT *, (row_number() OVER (PARTITION BY year, quarter ORDER BY max_su DESC NULLS LAST, username))::INTEGER AS rank
FROM (SELECT year, quarter, username, max(usage_su) AS max_su FROM stored_usage GROUP BY ALL)
