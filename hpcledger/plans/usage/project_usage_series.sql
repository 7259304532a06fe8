-- uses: project_usage_upsert
SELECT project, system, queue, year, quarter, usage_date,
       (row_number() OVER (PARTITION BY project, system, queue, year, quarter ORDER BY usage_date))::INTEGER
           AS point_no,
       usage_su / 1000 AS ksu
FROM project_usage_upsert
