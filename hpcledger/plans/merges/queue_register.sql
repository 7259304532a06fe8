SELECT system, queue, arg_min(weight, reading_id) AS chargeweight, min(reading_id) AS reading_id
FROM queue_readings
WHERE weight IS NOT NULL
GROUP BY ALL
