-- uses: stored_scans
SELECT *, (row_number() OVER (
           PARTITION BY project, system, storagepoint, year, quarter ORDER BY total_size DESC, username))::INTEGER
           AS rank
FROM (
    SELECT project, system, storagepoint, year, quarter, username, sum(size)::BIGINT AS total_size
    FROM stored_scans
    GROUP BY ALL
)
