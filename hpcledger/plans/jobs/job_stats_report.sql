-- uses: latest_jobs
SELECT queue, avg(waittime) FILTER (ncpusbin = 'XXS') AS xxs, avg(waittime) FILTER (ncpusbin = 'XS') AS xs,
       avg(waittime) FILTER (ncpusbin = 'S') AS s, avg(waittime) FILTER (ncpusbin = 'M') AS m,
       avg(waittime) FILTER (ncpusbin = 'L') AS l
FROM latest_jobs
WHERE status = 'F' AND ncpusbin IS NOT NULL AND project IN (
    SELECT coalesce(group_name, term)
    FROM unnest(['ocean', 'weather', 'hub01']) AS selection(term)
    LEFT JOIN host_groups ON list_contains(aliases, term)
)
GROUP BY queue
