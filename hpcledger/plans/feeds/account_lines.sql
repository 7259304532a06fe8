-- Every report line of the account logs, decoded and judged.
-- uses: log_lines
WITH decoded AS (
    SELECT file_name, line_no, ts, line, CASE WHEN json_valid(line) THEN
               CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS report
    FROM log_lines
    WHERE feed = 'account' AND NOT is_banner AND NOT is_stamp AND NOT regexp_full_match(line, '[ \t]*')
), typed AS (
    SELECT *, (report ->> 'status')::INTEGER AS status, report ->> 'project' AS project,
           report ->> 'message' AS message,
           from_json(report -> 'usage', '{
               "total_grant": "DOUBLE", "running_job_reserved": "DOUBLE", "used": "DOUBLE",
               "stakeholders": "MAP(VARCHAR, JSON)", "users": "MAP(VARCHAR, JSON)"}') AS usage
    FROM decoded
)
SELECT *, CASE WHEN ts IS NULL THEN 'no_time' WHEN report IS NULL THEN 'bad_json'
               WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
               WHEN project IS NULL OR usage IS NULL THEN 'incomplete' ELSE 'ok' END AS verdict
FROM typed
