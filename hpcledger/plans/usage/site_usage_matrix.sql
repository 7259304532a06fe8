-- uses: usage_by_user
SELECT year, quarter, usage_date, username, name, coalesce(usage_su, 0) AS usage_su
FROM (SELECT DISTINCT year, quarter, username, name FROM usage_by_user)
JOIN (SELECT DISTINCT year, quarter, usage_date FROM usage_by_user) USING (year, quarter)
LEFT JOIN usage_by_user USING (year, quarter, username, name, usage_date)
