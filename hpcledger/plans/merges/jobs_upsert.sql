-- uses: latest_jobs
SELECT year, jobid, project, queue, username, status, jobname, coalesce(exe, '') AS exe, ctime,
       date_sub('second', ctime, mtime) AS mtime, date_sub('second', ctime, qtime) AS qtime,
       date_sub('second', ctime, stime) AS stime, waittime, maxwalltime, coalesce(maxmem, 0) AS maxmem, ncpus,
       walltime, coalesce(mem, 0) AS mem, cputime, cpuutil, exitstatus
FROM latest_jobs
