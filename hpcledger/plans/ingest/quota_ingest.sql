-- uses: quota_facts
SELECT * EXCLUDE (file_name, line_no) FROM quota_facts
