-- uses: project_days, project_grants, calendar
WITH grid AS (
    SELECT * FROM (SELECT DISTINCT project, year, quarter FROM project_days)
    JOIN calendar USING (year, quarter)
    LEFT JOIN project_grants USING (project, year, quarter)
)
SELECT grid.project, grid.year, grid.quarter, day, used_su / 1000 AS used_ksu,
       (day - start_date) * grant_su / (end_date - start_date) / 1000 AS ideal_ksu
FROM grid
ASOF LEFT JOIN project_days AS used
    ON grid.project = used.project AND grid.year = used.year AND grid.quarter = used.quarter AND day <= usage_date
