SELECT username, uid, gid, fullname FROM host_users WHERE username IN (SELECT username FROM job_records)
