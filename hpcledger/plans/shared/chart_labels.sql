-- The label of everyone who has a reading.
SELECT username, coalesce(fullname, username) || ' (' || username || ')' AS name
FROM (SELECT username FROM usage_readings UNION SELECT username FROM storage_readings)
LEFT JOIN host_users USING (username)
