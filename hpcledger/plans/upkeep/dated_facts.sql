-- uses: account_ingest, quota_ingest, file_report_ingest, jobs_ingest
-- Every row that the dumps put in a store, with its day, its figure, and all its columns as one text.
SELECT fact AS table_name, project, usage_date AS day, value AS figure, account_ingest::VARCHAR AS whole
FROM account_ingest
UNION ALL SELECT fact, project, ts::DATE, inodes, quota_ingest::VARCHAR FROM quota_ingest
UNION ALL SELECT 'user_storage', project, scandate, inodes, file_report_ingest::VARCHAR FROM file_report_ingest
UNION ALL SELECT 'jobs', project, ctime::DATE, walltime, jobs_ingest::VARCHAR FROM jobs_ingest
