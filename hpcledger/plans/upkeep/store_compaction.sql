WITH compacted AS (
    WITH usage_readings AS (FROM usage_readings WHERE received_at < TIMESTAMP '2024-03-01'),
         storage_readings AS (FROM storage_readings WHERE received_at < TIMESTAMP '2024-03-01'),
         job_records AS (FROM job_records WHERE received_at < TIMESTAMP '2024-03-01')
    FROM <<winning_deliveries>>
)
SELECT table_name, delivery_id, if(count(*) = 2, 'kept', min(alone)) AS state, project, day, value
FROM (SELECT *, 'replaced' AS alone FROM compacted UNION ALL SELECT *, 'new' FROM <<winning_deliveries>>)
GROUP BY ALL
