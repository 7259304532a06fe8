SELECT project, system, scheme, year(usage_date)::INTEGER AS year, 'q' || quarter(usage_date) AS quarter,
       last(allocation ORDER BY usage_date, reading_id) AS allocation
FROM scheme_readings
WHERE allocation IS NOT NULL
GROUP BY ALL
