-- uses: usage_grant_sources
SELECT * EXCLUDE (reading_id) FROM usage_grant_sources
