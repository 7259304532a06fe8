-- uses: latest_jobs
SELECT year, jobid, username, coalesce(fullname, username) AS fullname, project, queue, status, ctime, jobname,
       waittime, maxwalltime, coalesce(maxmem, 0) AS maxmem, ncpus, coalesce(mem, 0) AS mem, cputime, cpuutil,
       exitstatus, ncpusbin
FROM latest_jobs LEFT JOIN host_users USING (username)
WHERE status = 'F'
