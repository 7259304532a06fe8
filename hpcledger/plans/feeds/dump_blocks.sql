-- uses: log_lines
SELECT feed, file_name, block_no, min(line_no) AS line_no, ts, greatest(count(*) - 2, 0)::INTEGER AS n_lines
FROM log_lines
WHERE block_no > 0
GROUP BY ALL
