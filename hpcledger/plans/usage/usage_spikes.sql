-- uses: daily_usage_increments
SELECT project, username, usage_date, su_per_day, usual_su_per_day
FROM daily_usage_increments
JOIN (
    SELECT project, username, median(su_per_day) AS usual_su_per_day
    FROM daily_usage_increments
    WHERE su_per_day > 0
    GROUP BY ALL
) USING (project, username)
WHERE su_per_day > 10 * usual_su_per_day
