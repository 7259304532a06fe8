-- Every day of every quarter that has a reading.
WITH starts AS (
    SELECT DISTINCT date_trunc('quarter', day)::DATE AS start_date
    FROM (SELECT usage_date AS day FROM usage_readings UNION SELECT usage_date FROM scheme_readings
          UNION SELECT usage_date FROM queue_readings UNION SELECT ts::DATE FROM quota_readings
          UNION SELECT scandate FROM storage_readings)
), bounds AS (
    SELECT start_date, (start_date + INTERVAL 3 MONTH)::DATE - 1 AS end_date FROM starts
)
SELECT year(start_date)::INTEGER AS year, 'q' || quarter(start_date) AS quarter, start_date, end_date,
       unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
FROM bounds
