WITH first_sightings AS (
    SELECT username, fullname AS given FROM usage_readings
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY reading_id) = 1
)
SELECT username, CASE WHEN given IS NULL THEN uid END AS uid, CASE WHEN given IS NULL THEN gid END AS gid,
       coalesce(given, fullname, username) AS fullname
FROM (SELECT username FROM usage_readings UNION SELECT username FROM storage_readings)
LEFT JOIN first_sightings USING (username)
LEFT JOIN host_users USING (username)
