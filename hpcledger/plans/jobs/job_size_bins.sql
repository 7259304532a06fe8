-- uses: latest_jobs
SELECT queue, coalesce(list_position(['XXS', 'XS', 'S', 'M', 'L'], ncpusbin), 0) AS bin_no, ncpusbin,
       count(*) AS n_jobs, coalesce(sum(core_seconds), 0) / 3600 AS core_hours
FROM latest_jobs
WHERE status = 'F'
GROUP BY ALL
