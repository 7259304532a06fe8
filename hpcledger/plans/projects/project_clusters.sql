WITH RECURSIVE members AS (
    SELECT DISTINCT project, username FROM usage_readings WHERE usage_su > 0
), links AS (
    SELECT DISTINCT one.project, other.project AS neighbour FROM members AS one JOIN members AS other USING (username)
), reach AS (
    SELECT project AS start, project FROM usage_readings
    UNION
    SELECT start, neighbour FROM reach JOIN links USING (project)
)
SELECT project, min(start) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY project
