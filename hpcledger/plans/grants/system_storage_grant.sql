-- uses: storage_grant_changes
SELECT project, year, quarter, if(system = 'global', 'gdata', 'scratch') AS requested, system, storagepoint,
       capacity, inodes
FROM storage_grant_changes
WHERE system = 'global' OR (system = 'hpc1' AND storagepoint = 'scratch')
QUALIFY row_number() OVER (PARTITION BY project, year, quarter, system ORDER BY grant_date, storagepoint) = 1
