-- uses: job_values
SELECT file_name, job_key, max(amount) FILTER (name = 'maxwalltime') AS maxwalltime,
       max(amount) FILTER (name = 'walltime') AS walltime, max(amount) FILTER (name = 'cputime') AS cputime,
       count(*) FILTER (kind = 'duration' AND amount IS NULL) > 0 AS bad
FROM job_entries LEFT JOIN job_values USING (file_name, job_key)
GROUP BY ALL
