-- uses: latest_jobs
SELECT true AS is_total, '' AS status, count(*) AS n_jobs FROM latest_jobs
UNION ALL
SELECT false, status, count(*) FROM latest_jobs GROUP BY status
