-- The last delivered scheme reading per grant and day.
SELECT *, year(usage_date)::INTEGER AS year, 'q' || quarter(usage_date) AS quarter
FROM scheme_readings
QUALIFY row_number() OVER (PARTITION BY project, system, scheme, usage_date ORDER BY reading_id DESC) = 1
