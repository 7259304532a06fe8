-- Every scheduler dump, with its content as JSON if that is a whole object.
SELECT file_name, CASE WHEN json_valid(content) THEN
           CASE WHEN json_type(content) = 'OBJECT' THEN content::JSON END END AS document
FROM job_dumps
