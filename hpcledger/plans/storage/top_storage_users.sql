-- uses: scan_cells, chart_labels
WITH last_scans AS (
    SELECT * FROM scan_cells
    QUALIFY scandate = max(scandate) OVER (PARTITION BY project, system, storagepoint, year, quarter)
), amounts AS (
    SELECT *, 'size' AS measure, size AS amount FROM last_scans UNION ALL SELECT *, 'inodes', inodes FROM last_scans
)
SELECT project, system, storagepoint, year, quarter, measure,
       (row_number() OVER (
           PARTITION BY project, system, storagepoint, year, quarter, measure ORDER BY amount DESC, username))::INTEGER
           AS rank,
       scandate, username, name, amount
FROM amounts JOIN chart_labels USING (username)
QUALIFY rank <= 10
