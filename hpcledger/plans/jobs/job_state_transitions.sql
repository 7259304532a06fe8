WITH pairs AS (
    SELECT queue, lag(status) OVER life AS from_status, status AS to_status,
           date_sub('second', lag(mtime) OVER life, mtime) AS seconds
    FROM job_records
    WINDOW life AS (PARTITION BY jobid, year(ctime) ORDER BY mtime, record_id)
)
SELECT queue, from_status, to_status, count(*) AS n_transitions, avg(seconds) AS mean_seconds,
       max(seconds) AS max_seconds
FROM pairs
WHERE from_status <> to_status
GROUP BY ALL
