-- uses: minute_readings
WITH sums AS (SELECT metric_name, env, topic, partition_label, tick, sum(reading) AS total FROM minute_readings GROUP BY ALL)
SELECT env, topic, partition_label, tick, s.total AS size_bytes, r.total AS replicas, s.total / nullif(r.total, 0) AS ratio
FROM sums s JOIN sums r USING (env, topic, partition_label, tick)
WHERE s.metric_name = 'log_size_bytes' AND r.metric_name = 'partition_replicas'
