-- The last delivered quota reading per space and time.
SELECT *, year(ts)::INTEGER AS year, 'q' || quarter(ts) AS quarter
FROM quota_readings
QUALIFY row_number() OVER (PARTITION BY project, system, storagepoint, ts ORDER BY reading_id DESC) = 1
