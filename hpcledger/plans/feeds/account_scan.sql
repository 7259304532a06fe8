-- uses: account_lines
SELECT file_name, line_no, ts, verdict, status, project, message, usage.total_grant,
       usage.running_job_reserved AS reserved, usage.used,
       cardinality(usage.stakeholders)::INTEGER AS n_schemes, cardinality(usage.users)::INTEGER AS n_users
FROM account_lines
