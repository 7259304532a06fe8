-- uses: stored_usage
SELECT group_alias, usage_date, coalesce(sum(usage_su), 0) / 1000 AS ksu,
       count(DISTINCT project) AS n_projects, count(DISTINCT username) AS n_users
FROM stored_usage
JOIN (SELECT DISTINCT group_name AS project, unnest(aliases) AS group_alias FROM host_groups) USING (project)
WHERE group_alias IS NOT NULL
GROUP BY ALL
