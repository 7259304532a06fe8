-- uses: jobs_scan
-- The stored rows, each with the file that it came from.
WITH parsed AS (
    SELECT file_name, job_key, map(list(name), list(ts)) AS times, map(list(name), list(amount)) AS amounts
    FROM job_values
    GROUP BY ALL
)
SELECT year(times['ctime'])::INTEGER AS year, split_part(job_key, '.', 1) AS jobid, project, queue,
       split_part(job_owner, '@', 1) AS username, job_state AS status, job_name AS jobname,
       regexp_replace(coalesce(entry ->> 'executable', ''), '<[^<]+?>', '', 'g') AS exe,
       times['ctime'] AS ctime,
       date_sub('second', times['ctime'], times['mtime']) AS mtime,
       date_sub('second', times['ctime'], times['qtime']) AS qtime,
       date_sub('second', times['ctime'], times['stime']) AS stime,
       date_sub('second', times['ctime'], coalesce(times['stime'], TIMESTAMP '2024-05-16')) AS waittime,
       amounts['maxwalltime'] AS maxwalltime, coalesce(amounts['maxmem'], 0) AS maxmem, ncpus,
       amounts['walltime'] AS walltime, coalesce(amounts['mem'], 0) AS mem, amounts['cputime'] AS cputime,
       amounts['cputime'] / nullif(amounts['walltime']::DOUBLE * ncpus, 0) AS cpuutil, exit_status AS exitstatus,
       file_name
FROM jobs_scan JOIN job_entries USING (file_name, job_key) JOIN parsed USING (file_name, job_key)
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY year, jobid ORDER BY times['mtime'] DESC, file_name DESC, job_key DESC) = 1
