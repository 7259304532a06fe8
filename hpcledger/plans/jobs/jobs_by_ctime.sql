-- uses: latest_jobs
SELECT year, jobid, project, queue, username, jobname, ctime, ncpus, exitstatus
FROM latest_jobs
WHERE status = 'F' AND ctime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'
