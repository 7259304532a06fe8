-- uses: latest_jobs, queue_register
SELECT project, queue, year, quarter, count(*) AS n_jobs, coalesce(sum(core_seconds), 0) / 3600 AS core_hours,
       chargeweight, core_hours * chargeweight AS charge_su
FROM latest_jobs LEFT JOIN (SELECT queue, chargeweight FROM queue_register WHERE system = 'hpc1') USING (queue)
WHERE status = 'F'
GROUP BY project, queue, year, quarter, chargeweight
