-- uses: queue_register
SELECT project, system, queue, usage_date, year(usage_date)::INTEGER AS year, 'q' || quarter(usage_date) AS quarter,
       usage_cpu, usage_wall, usage_su, reading_id
FROM queue_readings SEMI JOIN queue_register USING (system, queue)
QUALIFY row_number() OVER (PARTITION BY project, system, queue, usage_date ORDER BY reading_id DESC) = 1
