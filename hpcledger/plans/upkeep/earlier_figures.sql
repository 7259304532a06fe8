-- The stored rows after only what was received before the second load.
WITH usage_readings AS (FROM usage_readings WHERE received_at < TIMESTAMP '2024-02-15'),
     scheme_readings AS (FROM scheme_readings WHERE received_at < TIMESTAMP '2024-02-15'),
     queue_readings AS (FROM queue_readings WHERE received_at < TIMESTAMP '2024-02-15'),
     quota_readings AS (FROM quota_readings WHERE received_at < TIMESTAMP '2024-02-15'),
     storage_readings AS (FROM storage_readings WHERE received_at < TIMESTAMP '2024-02-15'),
     job_records AS (FROM job_records WHERE received_at < TIMESTAMP '2024-02-15')
FROM <<stored_figures>>
