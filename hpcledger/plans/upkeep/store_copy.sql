-- uses: earlier_figures, stored_figures
SELECT location, table_name, project, year, quarter, count(*) AS n_rows, coalesce(sum(figure), 0) AS total
FROM (SELECT 'source' AS location, * FROM earlier_figures UNION ALL SELECT 'copy', * FROM stored_figures)
GROUP BY ALL
