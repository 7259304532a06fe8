-- The history, each row with the reading that it was taken from.
WITH RECURSIVE ordered AS (
    SELECT project, system, storagepoint, ts, size_quota AS capacity, inodes_quota AS inodes, reading_id,
           dense_rank() OVER (ORDER BY project, system, storagepoint, date_trunc('quarter', ts)) AS grant_no,
           row_number() OVER (
               PARTITION BY project, system, storagepoint, date_trunc('quarter', ts) ORDER BY ts, reading_id) AS place
    FROM (SELECT DISTINCT * FROM quota_readings)
), walk AS (
    SELECT grant_no, place, capacity AS old_capacity, inodes AS old_inodes, true AS kept
    FROM ordered
    WHERE place = 1
    UNION ALL
    SELECT grant_no, place, if(moved, capacity, old_capacity), if(moved, inodes, old_inodes), moved
    FROM (
        SELECT next.*, old_capacity, old_inodes,
               abs(capacity::HUGEINT - old_capacity) > greatest(1024, 1e-9 * greatest(abs(capacity), abs(old_capacity)))
               OR abs(inodes::HUGEINT - old_inodes) > greatest(1024, 1e-9 * greatest(abs(inodes), abs(old_inodes)))
                   AS moved
        FROM walk JOIN ordered AS next ON next.grant_no = walk.grant_no AND next.place = walk.place + 1
    )
)
SELECT project, system, storagepoint, 'Combined' AS scheme, year(ts)::INTEGER AS year,
       'q' || quarter(ts) AS quarter, ts::DATE AS grant_date, capacity, inodes, reading_id
FROM ordered JOIN walk USING (grant_no, place)
WHERE kept
QUALIFY row_number() OVER (PARTITION BY grant_no, ts::DATE ORDER BY place DESC) = 1
