-- uses: quota_lines
SELECT file_name, line_no, ts, verdict, fields[1] AS project, fields[2] AS storagepoint, figures[1] AS size,
       figures[2] AS size_quota, figures[3] AS inodes, figures[4] AS inodes_quota
FROM quota_lines
WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, ts, verdict FROM quota_lines WHERE verdict <> 'ok'
