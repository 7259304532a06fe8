-- uses: jobs_scan
WITH loads AS (
    SELECT file_name, row_number() OVER (ORDER BY received_at, file_name) AS load_no FROM job_dumps
), firsts AS (
    SELECT min(load_no) AS first_load FROM jobs_scan JOIN loads USING (file_name)
    WHERE verdict = 'ok'
    GROUP BY right(ctime, 4), split_part(job_key, '.', 1)
), counted AS (
    SELECT file_name, load_no, count(*) FILTER (verdict = 'ok') AS n_found,
           count(*) FILTER (verdict <> 'ok') AS n_rejected,
           (SELECT count(*) FROM firsts WHERE first_load = load_no) AS n_new
    FROM loads LEFT JOIN jobs_scan USING (file_name)
    GROUP BY file_name, load_no
)
SELECT *, n_found - n_new AS n_updated, (sum(n_new) OVER (ORDER BY load_no))::BIGINT AS n_stored FROM counted
