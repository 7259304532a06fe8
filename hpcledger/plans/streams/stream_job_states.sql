-- uses: latest_jobs
SELECT project, queue, status, count(*) AS n_jobs, coalesce(sum(ncpus), 0)::BIGINT AS ncpus,
       min(ctime) AS oldest_ctime
FROM latest_jobs
GROUP BY ALL
