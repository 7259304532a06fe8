-- The history, each row with the reading that it was taken from.
WITH kept AS (
    SELECT * FROM scheme_readings
    WHERE allocation IS NOT NULL
    QUALIFY allocation IS DISTINCT FROM lag(allocation) OVER (
        PARTITION BY project, system, scheme, date_trunc('quarter', usage_date) ORDER BY usage_date, reading_id)
)
SELECT project, system, scheme, year(usage_date)::INTEGER AS year, 'q' || quarter(usage_date) AS quarter,
       usage_date AS grant_date, arg_max(allocation, reading_id) AS allocation, max(reading_id) AS reading_id
FROM kept
GROUP BY ALL
