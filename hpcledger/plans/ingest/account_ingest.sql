-- uses: account_facts
SELECT * EXCLUDE (file_name, line_no) FROM account_facts
