-- uses: file_report_scan
-- The stored rows, each with the file that it came from.
WITH named AS (
    SELECT *, storagepoint = 'scratch' AS on_scratch,
           coalesce((SELECT min(username) FROM host_users WHERE uid = entry.uid), uid::VARCHAR) AS username,
           coalesce((SELECT min(group_name) FROM host_groups WHERE gid = entry.gid), gid::VARCHAR) AS group_name
    FROM file_report_scan AS entry
    WHERE verdict = 'ok'
), booked AS (
    SELECT if(on_scratch, project, group_name) AS project, username, if(on_scratch, 'hpc1', 'global') AS system,
           storagepoint, if(on_scratch, group_name, named.project) AS folder, scan_time[:10]::DATE AS scandate,
           512 * trunc(blocks_single + blocks_multiple)::BIGINT AS size,
           trunc(count_single + count_multiple)::BIGINT AS inodes, file_name, position
    FROM named
)
SELECT * EXCLUDE (position)
FROM booked
QUALIFY row_number() OVER (
    PARTITION BY project, username, system, storagepoint, folder, scandate ORDER BY file_name DESC, position DESC) = 1
