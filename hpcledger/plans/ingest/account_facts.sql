-- uses: account_lines
-- The stored rows, each with the file and line that it came from.
WITH reports AS (
    SELECT project, ts::DATE AS usage_date, usage, file_name, line_no,
           row_number() OVER (ORDER BY ts, file_name, line_no) AS place
    FROM account_lines
    WHERE verdict = 'ok'
), schemes AS (
    SELECT *, unnest(map_entries(usage.stakeholders)) AS one FROM reports
), members AS (
    SELECT *, unnest(map_entries(usage.users)) AS one FROM reports
), grants AS (
    SELECT project, one.key AS member, usage_date, (one.value ->> 'grant')::DOUBLE AS value, place, file_name, line_no
    FROM schemes
), facts AS (
    SELECT 'usage_grant' AS fact, * FROM grants
    WHERE value IS NOT NULL
    QUALIFY value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY project, member, date_trunc('quarter', usage_date) ORDER BY place)
    UNION ALL
    SELECT 'project_usage', project, 'combined', usage_date, usage.used, place, file_name, line_no
    FROM reports
    UNION ALL
    SELECT 'scheme_usage', project, one.key, usage_date, (one.value ->> 'balance')::DOUBLE, place, file_name, line_no
    FROM schemes
    UNION ALL
    SELECT 'user_usage', project, one.key, usage_date, (one.value ->> 'usage')::DOUBLE, place, file_name, line_no
    FROM members
)
SELECT fact, project, 'hpc1' AS system, member, usage_date, value, file_name, line_no
FROM facts
QUALIFY row_number() OVER (PARTITION BY fact, project, member, usage_date ORDER BY place DESC) = 1
