-- uses: job_facts
SELECT * EXCLUDE (file_name) FROM job_facts
