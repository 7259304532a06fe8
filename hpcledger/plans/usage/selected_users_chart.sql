-- uses: usage_quarter_grid, select_users
WITH chosen AS (
    FROM usage_quarter_grid JOIN (SELECT DISTINCT username, name FROM select_users) USING (username)
), legend AS (
    SELECT year, quarter, username, row_number() OVER (
               PARTITION BY year, quarter ORDER BY round(arg_max(ksu, source_date), 9) DESC, username)::INTEGER AS rank
    FROM chosen
    GROUP BY year, quarter, username
)
SELECT year, quarter, username, name, rank, day, ksu, 500 * (day - start_date) / (end_date - start_date) AS ideal_ksu
FROM chosen JOIN legend USING (year, quarter, username) JOIN calendar USING (year, quarter, day)
