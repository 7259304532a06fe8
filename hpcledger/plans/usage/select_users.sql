-- uses: usage_by_user
SELECT username, name, usage_date, coalesce(usage_su, 0) / 1000 AS ksu
FROM usage_by_user
WHERE regexp_matches(name, 'Vel|osk|7[)]$')
