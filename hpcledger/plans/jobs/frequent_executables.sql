-- uses: latest_jobs
SELECT year, quarter, exe, count(*) AS est_jobs, (sum(count(*)) OVER (PARTITION BY year, quarter))::BIGINT AS n_jobs
FROM latest_jobs
WHERE exe <> ''
GROUP BY year, quarter, exe
QUALIFY est_jobs * 100 >= n_jobs
