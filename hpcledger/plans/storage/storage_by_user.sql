-- uses: scan_cells, calendar, chart_labels
WITH sources AS (
    SELECT project, system, storagepoint, day, min(scandate) AS scandate
    FROM (SELECT DISTINCT project, system, storagepoint, year, quarter, scandate FROM scan_cells)
    JOIN calendar USING (year, quarter)
    WHERE day <= scandate
    GROUP BY ALL
)
SELECT project, system, storagepoint, year, quarter, username, name, day, scandate, size, inodes
FROM sources JOIN scan_cells USING (project, system, storagepoint, scandate) JOIN chart_labels USING (username)
