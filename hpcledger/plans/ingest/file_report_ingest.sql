-- uses: scan_facts
SELECT * EXCLUDE (file_name) FROM scan_facts
