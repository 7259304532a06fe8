-- uses: latest_jobs
SELECT project, username, count(*) AS n_jobs, count(*) FILTER (exitstatus <> 0) AS n_failed,
       sum(core_seconds) / 3600 AS core_hours, sum(cputime) / sum(core_seconds) AS cpu_efficiency,
       sum(walltime) / nullif(sum(maxwalltime), 0) AS time_efficiency,
       sum(mem) FILTER (maxmem IS NOT NULL) / nullif(sum(maxmem) FILTER (mem IS NOT NULL), 0) AS mem_efficiency
FROM latest_jobs
WHERE status = 'F' AND walltime > 0 AND ncpus > 0 AND cputime IS NOT NULL
GROUP BY ALL
