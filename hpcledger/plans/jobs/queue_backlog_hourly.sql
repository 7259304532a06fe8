-- uses: latest_jobs
WITH hours AS (
    SELECT queue,
           unnest(generate_series(TIMESTAMP '2023-10-01 00:00:00', TIMESTAMP '2024-05-15 23:00:00', INTERVAL 1 HOUR))
               AS hour_ts
    FROM (SELECT DISTINCT queue FROM latest_jobs)
), present AS (
    SELECT queue, hour_ts, coalesce(stime <= hour_ts, false) AS is_running, ncpus
    FROM hours JOIN latest_jobs USING (queue)
    WHERE least(qtime, stime) <= hour_ts AND hour_ts < if(status IN ('F', 'X', 'M'), mtime, TIMESTAMP 'infinity')
)
SELECT queue, hour_ts, count(*) FILTER (NOT is_running) AS n_waiting, count(*) FILTER (is_running) AS n_running,
       coalesce(sum(ncpus) FILTER (is_running), 0)::BIGINT AS busy_cpus
FROM hours LEFT JOIN present USING (queue, hour_ts)
GROUP BY ALL
