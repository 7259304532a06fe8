-- uses: stored_usage
SELECT project, username, usage_date, usage_cpu, usage_wall, usage_su, efficiency
FROM stored_usage
WHERE usage_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
