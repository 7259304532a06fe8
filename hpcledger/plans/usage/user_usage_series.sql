-- uses: stored_usage
SELECT project, username, year, quarter, usage_date,
       (row_number() OVER (PARTITION BY project, username, year, quarter ORDER BY usage_date))::INTEGER AS point_no,
       usage_su AS su
FROM stored_usage
