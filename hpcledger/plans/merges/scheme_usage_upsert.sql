-- uses: stored_balances
SELECT project, system, scheme, usage_date, year, quarter, balance AS usage_su, reading_id FROM stored_balances
