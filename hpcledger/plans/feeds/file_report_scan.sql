-- uses: scan_arrays
WITH named AS (
    SELECT *, CASE WHEN len(string_split(file_name, '.')) = 4 THEN split_part(file_name, '.', 3) END AS storagepoint
    FROM scan_arrays
), judged AS (
    SELECT *, CASE WHEN storagepoint IS NULL THEN 'bad_name'
                   WHEN storagepoint <> 'scratch' AND NOT starts_with(storagepoint, 'gdata') THEN 'unknown_point'
                   WHEN entries IS NULL THEN 'bad_json' END AS verdict
    FROM named
), listed AS (
    SELECT file_name, storagepoint, unnest(entries) AS entry, unnest(range(1, len(entries) + 1))::INTEGER AS position
    FROM judged
    WHERE verdict IS NULL
), typed AS (
    SELECT file_name, position, storagepoint, entry ->> 'project' AS project, (entry ->> 'gid')::BIGINT AS gid,
           (entry ->> 'uid')::BIGINT AS uid, entry ->> 'scan_time' AS scan_time,
           (entry ->> '$.blocks.single')::BIGINT AS blocks_single,
           (entry ->> '$.blocks.multiple')::DOUBLE AS blocks_multiple,
           (entry ->> '$.count.single')::BIGINT AS count_single,
           (entry ->> '$.count.multiple')::DOUBLE AS count_multiple
    FROM listed
)
SELECT file_name, position, storagepoint,
       CASE WHEN project IS NULL OR gid IS NULL OR uid IS NULL OR scan_time IS NULL OR blocks_single IS NULL
                 OR blocks_multiple IS NULL OR count_single IS NULL OR count_multiple IS NULL THEN 'incomplete'
            WHEN regexp_full_match(
                     scan_time, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?')
                 AND try_cast(scan_time[:19] AS TIMESTAMP) IS NOT NULL THEN 'ok'
            ELSE 'bad_time' END AS verdict,
       * EXCLUDE (file_name, position, storagepoint)
FROM typed
UNION ALL BY NAME
SELECT file_name, 0 AS position, storagepoint, verdict FROM judged WHERE verdict IS NOT NULL
