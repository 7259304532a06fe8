SELECT source, reading_id, project, 'unknown_quarter' AS reason, year(day) || '.q' || quarter(day) AS missing_key
FROM (
    SELECT 'scheme_readings' AS source, reading_id, project, usage_date AS day FROM scheme_readings
    UNION SELECT 'quota_readings', reading_id, project, ts::DATE FROM quota_readings
)
WHERE date_trunc('quarter', day) NOT IN (SELECT date_trunc('quarter', usage_date) FROM usage_readings)
UNION
SELECT 'queue_readings', reading_id, project, 'unknown_queue', system || '/' || queue
FROM queue_readings
QUALIFY count(weight) OVER (PARTITION BY system, queue) = 0
