-- uses: calendar
SELECT year, quarter, start_date, end_date, count(*) AS n_readings,
       start_date = max(start_date) OVER () AS is_latest
FROM (
    SELECT DISTINCT reading_id, usage_date AS day FROM usage_readings
    UNION ALL SELECT DISTINCT reading_id, usage_date FROM scheme_readings
    UNION ALL SELECT DISTINCT reading_id, usage_date FROM queue_readings
    UNION ALL SELECT DISTINCT reading_id, ts::DATE FROM quota_readings
    UNION ALL SELECT DISTINCT reading_id, scandate FROM storage_readings
)
JOIN calendar USING (day)
GROUP BY year, quarter, start_date, end_date
