-- A stream must end where one pass over all readings does.
-- uses: storage_grant_changes
SELECT * FROM storage_grant_changes
