-- uses: latest_jobs
SELECT year, jobid, project, queue, username, ctime, ncpus
FROM latest_jobs
WHERE status = 'F' AND project IN (
    SELECT coalesce(group_name, term)
    FROM unnest(['ocean', 'genomics', 'hub01', 'none00']) AS selection(term)
    LEFT JOIN host_groups ON list_contains(aliases, term)
)
