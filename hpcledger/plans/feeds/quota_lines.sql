-- Every table line of the quota logs, split and judged.
-- uses: log_lines
WITH headed AS (
    SELECT *, max(CASE WHEN regexp_full_match(line, '(?s)[ \t]*fs.*iLimit[ \t]*') THEN line_no END)
                  OVER (PARTITION BY file_name, block_no ORDER BY line_no) AS header_no
    FROM log_lines
    WHERE feed = 'quota'
), open AS (
    SELECT * FROM headed
    WHERE line_no > header_no + 1
    QUALIFY NOT bool_or(starts_with(line, repeat('-', 11))) OVER (PARTITION BY file_name, header_no ORDER BY line_no)
), split AS (
    SELECT file_name, line_no, ts, line, regexp_extract_all(line, '[^ \t]+') AS fields FROM open
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(field, '\d+') THEN try_cast(field AS BIGINT) END
               FOR field IN [fields[3], fields[4], fields[6], fields[7]]] AS figures
    FROM split
    WHERE len(fields) > 0
)
SELECT *, CASE WHEN ts IS NULL THEN 'no_time'
               WHEN len(fields) < 8 OR list_count(figures) < 4 THEN 'bad_row' ELSE 'ok' END AS verdict
FROM typed
