WITH days AS (
    SELECT 'usage_readings' AS source, project, usage_date AS day FROM usage_readings
    UNION SELECT 'scheme_readings', project, usage_date FROM scheme_readings
    UNION SELECT 'queue_readings', project, usage_date FROM queue_readings
    UNION SELECT 'quota_readings', project, ts::DATE FROM quota_readings
), runs AS (
    SELECT source, project, day + 1 AS gap_start,
           lead(day) OVER (PARTITION BY source, project ORDER BY day) - 1 AS gap_end
    FROM days
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS n_days FROM runs WHERE gap_end >= gap_start
