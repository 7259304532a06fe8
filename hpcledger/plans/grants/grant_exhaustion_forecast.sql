-- uses: stored_balances, calendar
SELECT project, system, scheme, year, quarter, count(*) AS n_points, arg_max(balance, day) AS last_balance,
       regr_slope(balance, day - start_date) AS su_per_day,
       regr_intercept(balance, day - end_date) AS end_balance
FROM (SELECT *, usage_date AS day FROM stored_balances WHERE balance IS NOT NULL)
JOIN calendar USING (year, quarter, day)
GROUP BY ALL
HAVING count(*) >= 3
