-- uses: stored_usage
SELECT project, username, usage_date, year, quarter, usage_cpu, usage_wall, usage_su, efficiency, reading_id
FROM stored_usage
