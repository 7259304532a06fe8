-- uses: current_usage_grant, calendar
SELECT project, system, scheme, year, quarter, day,
       (day - start_date) * allocation / (end_date - start_date) AS ideal_su
FROM current_usage_grant JOIN calendar USING (year, quarter)
WHERE day < end_date
