SELECT source, year(day)::INTEGER AS year, 'q' || quarter(day) AS quarter, count(*) AS n_readings,
       count(*) FILTER (received_at::DATE - day > 1) AS n_late,
       max(received_at::DATE - day)::INTEGER AS max_days_late, max(received_at)::DATE AS settled_on
FROM (
    SELECT 'usage_readings' AS source, reading_id, usage_date AS day, received_at FROM usage_readings
    UNION SELECT 'scheme_readings', reading_id, usage_date, received_at FROM scheme_readings
    UNION SELECT 'queue_readings', reading_id, usage_date, received_at FROM queue_readings
    UNION SELECT 'quota_readings', reading_id, ts::DATE, received_at FROM quota_readings
    UNION SELECT 'storage_readings', reading_id, scandate, received_at FROM storage_readings
)
GROUP BY ALL
