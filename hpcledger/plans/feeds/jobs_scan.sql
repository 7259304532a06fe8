-- uses: job_values
SELECT file_name, job_key,
       CASE WHEN list_count(json_extract_string(entry, [
                     '$.Job_Name', '$.Job_Owner', '$.job_state', '$.queue', '$.project', '$.ctime', '$.qtime',
                     '$.mtime', '$.Resource_List.walltime', '$.Resource_List.jobprio'])) IS DISTINCT FROM 10
            THEN 'incomplete' WHEN is_malformed THEN 'bad_value' ELSE 'ok' END AS verdict,
       entry ->> 'Job_Name' AS job_name, entry ->> 'Job_Owner' AS job_owner, entry ->> 'job_state' AS job_state,
       entry ->> 'queue' AS queue, entry ->> 'project' AS project, entry ->> 'ctime' AS ctime,
       entry ->> 'mtime' AS mtime, (entry ->> '$.Resource_List.ncpus')::INTEGER AS ncpus,
       (entry ->> 'Exit_status')::INTEGER AS exit_status
FROM job_entries
LEFT JOIN (
    SELECT file_name, job_key, bool_or(ts IS NULL AND amount IS NULL) AS is_malformed FROM job_values GROUP BY ALL
) USING (file_name, job_key)
UNION ALL BY NAME
SELECT file_name, '' AS job_key, 'bad_json' AS verdict FROM job_documents WHERE document IS NULL
