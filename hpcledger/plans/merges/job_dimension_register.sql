SELECT 'user' AS dimension, username AS name, coalesce(fullname, username) AS fullname
FROM job_records LEFT JOIN host_users USING (username)
UNION SELECT 'project', project, NULL FROM job_records
UNION SELECT 'queue', queue, NULL FROM job_records
UNION SELECT 'state', status, NULL FROM job_records
UNION SELECT 'executable', coalesce(exe, ''), NULL FROM job_records
