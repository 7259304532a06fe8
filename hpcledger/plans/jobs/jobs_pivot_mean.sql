-- uses: latest_jobs
SELECT project, queue, count(*) AS n_jobs, avg(cpuutil) AS mean_cpuutil
FROM latest_jobs
WHERE status = 'F' AND cpuutil IS NOT NULL
GROUP BY ALL
