-- Every entry of the readable scheduler dumps.
-- uses: job_documents
SELECT file_name, pair.key AS job_key, pair.value AS entry
FROM (
    SELECT file_name, unnest(map_entries(from_json(
               CASE WHEN 'Jobs' IN json_keys(document) THEN document -> 'Jobs' ELSE document END,
               '"MAP(VARCHAR, JSON)"'))) AS pair
    FROM job_documents
)
WHERE pair.key <> '_default'
