-- A stream must end where one load of all files does.
-- uses: account_ingest
SELECT * FROM account_ingest
