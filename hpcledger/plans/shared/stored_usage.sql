-- The last delivered compute reading per project, user and day.
SELECT *, year(usage_date)::INTEGER AS year, 'q' || quarter(usage_date) AS quarter
FROM usage_readings
QUALIFY row_number() OVER (PARTITION BY project, username, usage_date ORDER BY reading_id DESC) = 1
