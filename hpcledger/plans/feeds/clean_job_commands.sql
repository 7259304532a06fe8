-- uses: job_entries
SELECT file_name, job_key, regexp_replace(coalesce(entry ->> 'executable', ''), '<[^<]+?>', '', 'g') AS exe,
       regexp_replace(coalesce(entry ->> 'argument_list', ''), '<[^<]+?>', '', 'g')
           || coalesce(entry ->> 'Submit_arguments', '') AS arguments
FROM job_entries
