-- uses: stored_usage, calendar
WITH sources AS (
    SELECT year, quarter, day, min(usage_date) FILTER (usage_date >= day) AS usage_date
    FROM calendar JOIN (SELECT DISTINCT year, quarter, usage_date FROM stored_usage) USING (year, quarter)
    GROUP BY ALL
)
SELECT username, year, quarter, day, usage_date AS source_date,
       CASE WHEN usage_date IS NOT NULL THEN coalesce(sum(usage_su), 0) / 1000 END AS ksu
FROM (SELECT DISTINCT username, year, quarter FROM stored_usage)
JOIN sources USING (year, quarter)
LEFT JOIN stored_usage USING (username, year, quarter, usage_date)
GROUP BY username, year, quarter, day, usage_date
