-- uses: stored_balances
SELECT project, system, scheme, year, quarter, usage_date,
       (row_number() OVER (PARTITION BY project, system, scheme, year, quarter ORDER BY usage_date))::INTEGER
           AS point_no,
       balance / 1000 AS ksu
FROM stored_balances
