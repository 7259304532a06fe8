WITH named AS (
    SELECT project FROM usage_readings
    UNION ALL BY NAME SELECT project, system, scheme FROM scheme_readings
    UNION ALL BY NAME SELECT project, system FROM queue_readings
    UNION ALL BY NAME SELECT project, system, storagepoint, 'Combined' AS scheme FROM quota_readings
    UNION ALL BY NAME SELECT project, system, storagepoint FROM storage_readings
)
SELECT * FROM (
    SELECT 'project' AS dimension, '' AS system, project AS name, '' AS description FROM named
    UNION SELECT 'system', '', system, NULL FROM named
    UNION SELECT 'scheme', '', scheme, NULL FROM named
    UNION SELECT 'storagepoint', system, storagepoint, NULL FROM named
)
WHERE name IS NOT NULL
