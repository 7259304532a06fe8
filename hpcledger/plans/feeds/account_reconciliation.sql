-- uses: account_lines
WITH figures AS (
    SELECT file_name, line_no, ts, project, coalesce(usage.used, 0) AS used,
           coalesce(usage.running_job_reserved, 0) AS reserved, coalesce(usage.total_grant, 0) AS total_grant,
           coalesce(list_sum([(one ->> 'usage')::DOUBLE FOR one IN map_values(usage.users)]), 0) AS users_su,
           coalesce(list_sum([(one ->> 'balance')::DOUBLE FOR one IN map_values(usage.stakeholders)]), 0)
               AS balance_su
    FROM account_lines
    WHERE verdict = 'ok'
)
SELECT *, abs(users_su - used) > 0.5 AS users_mismatch,
       abs(used + reserved + balance_su - total_grant) > 0.5 AS grant_mismatch
FROM figures
WHERE users_mismatch OR grant_mismatch
