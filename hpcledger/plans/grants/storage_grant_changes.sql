-- uses: storage_grant_sources
SELECT * EXCLUDE (reading_id) FROM storage_grant_sources
