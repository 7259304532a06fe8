WITH remaining AS (
    WITH account_logs AS (FROM account_logs WHERE strftime(received_at, '%Y-%m') <> '2024-01'),
         quota_logs AS (FROM quota_logs WHERE strftime(received_at, '%Y-%m') <> '2024-01'),
         scan_files AS (FROM scan_files WHERE strftime(received_at, '%Y-%m') <> '2024-01'),
         job_dumps AS (FROM job_dumps WHERE strftime(received_at, '%Y-%m') <> '2024-01')
    FROM <<dated_facts>>
)
SELECT table_name, project, day, count(old.whole) AS n_before, count(new.whole) AS n_after,
       count(*) FILTER (old.whole = new.whole) AS n_unchanged,
       coalesce(sum(old.figure), 0) AS total_before, coalesce(sum(new.figure), 0) AS total_after
FROM <<dated_facts>> AS old FULL JOIN remaining AS new USING (table_name, project, day, whole)
GROUP BY ALL
HAVING n_unchanged < greatest(n_before, n_after)
