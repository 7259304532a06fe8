-- Every scan report, with its entries if it is a whole JSON array.
SELECT file_name, CASE WHEN json_valid(content) THEN
           CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END END AS entries
FROM scan_files
