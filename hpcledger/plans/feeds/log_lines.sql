-- Every line of the account and quota logs, with its block and that block's time.
WITH split AS (
    SELECT feed, file_name, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
    FROM (SELECT 'account' AS feed, * FROM account_logs UNION ALL SELECT 'quota', * FROM quota_logs)
    WHERE content <> ''
), numbered AS (
    SELECT feed, file_name, unnest(lines) AS line, unnest(range(1, len(lines) + 1))::INTEGER AS line_no FROM split
), marked AS (
    SELECT *, starts_with(line, repeat('%', 16)) AS is_banner FROM numbered
), blocks AS (
    SELECT *, (sum(is_banner::INTEGER) OVER lines)::INTEGER AS block_no,
           lag(is_banner, 1, false) OVER lines AS is_stamp
    FROM marked
    WINDOW lines AS (PARTITION BY feed, file_name ORDER BY line_no)
)
SELECT *, max(CASE WHEN is_stamp AND regexp_full_match(
           line, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2}  ?\d\d? \d\d:\d\d:\d\d [A-Za-z]+ \d{4}')
       THEN try_strptime(regexp_replace(line[5:], ' [A-Za-z]+ ', ' '), '%b %d %H:%M:%S %Y') END)
       OVER (PARTITION BY feed, file_name, block_no) AS ts
FROM blocks
