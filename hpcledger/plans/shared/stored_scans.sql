-- The last delivered scan reading per space, user, folder and date.
SELECT *, year(scandate)::INTEGER AS year, 'q' || quarter(scandate) AS quarter
FROM storage_readings
QUALIFY row_number() OVER (
    PARTITION BY project, username, system, storagepoint, folder, scandate ORDER BY reading_id DESC) = 1
