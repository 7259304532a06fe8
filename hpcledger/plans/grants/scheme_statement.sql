-- uses: current_usage_grant, stored_balances
SELECT system, scheme, year, quarter, count(*) AS n_projects, count(*) FILTER (balance < 0) AS n_overdrawn,
       coalesce(sum(allocation), 0) AS granted_su, sum(greatest(balance, 0)) AS unused_su,
       sum(greatest(-balance, 0)) AS overdrawn_su
FROM current_usage_grant
FULL JOIN (
    SELECT project, system, scheme, year, quarter, arg_max(balance, usage_date) AS balance
    FROM stored_balances
    WHERE balance IS NOT NULL
    GROUP BY ALL
) USING (project, system, scheme, year, quarter)
GROUP BY ALL
