-- uses: scan_arrays
WITH listed AS (
    SELECT unnest(entries) AS entry FROM scan_arrays
), ids AS (
    SELECT 'uid' AS kind, (entry ->> 'uid')::BIGINT AS id FROM listed
    UNION ALL SELECT 'gid', (entry ->> 'gid')::BIGINT FROM listed
), names AS (
    SELECT 'uid' AS kind, uid AS id, min(username) AS known FROM host_users GROUP BY uid
    UNION ALL SELECT 'gid', gid, min(group_name) FROM host_groups GROUP BY gid
)
SELECT kind, id, coalesce(known, id::VARCHAR) AS name, known IS NOT NULL AS resolved, count(*) AS n_entries
FROM ids LEFT JOIN names USING (kind, id)
WHERE id IS NOT NULL
GROUP BY ALL
