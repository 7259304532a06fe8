-- uses: stored_quota_readings
WITH recent AS (
    SELECT *, date_sub('microsecond', max(ts) OVER space, ts) / 86400e6 AS days,
           size - arg_max(size, ts) OVER space AS rise
    FROM stored_quota_readings
    WINDOW space AS (PARTITION BY project, system, storagepoint)
    QUALIFY days >= -30
), fits AS (
    SELECT project, system, storagepoint, max(ts) AS ts, arg_max(size, ts) AS size,
           arg_max(size_quota, ts) AS size_quota, count(*) AS n_points,
           CASE WHEN count(*) >= 3 THEN regr_slope(rise, days) END AS bytes_per_day
    FROM recent
    GROUP BY ALL
)
SELECT *, CASE WHEN size >= size_quota THEN 0 WHEN bytes_per_day >= 1 THEN (size_quota - size) / bytes_per_day END
           AS days_to_full
FROM fits
