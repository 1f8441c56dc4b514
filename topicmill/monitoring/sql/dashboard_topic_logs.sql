-- uses: minute_readings
WITH shown AS (SELECT * FROM minute_readings WHERE env <> '' AND topic <> '')
SELECT metric_name AS panel, env, topic, '' AS labels, tick, sum(reading) AS panel_value
FROM shown
WHERE metric_name IN ('log_size_bytes', 'partition_under_min_isr', 'partition_under_replicated')
GROUP BY metric_name, env, topic, tick
UNION ALL
SELECT metric_name, env, topic, labels, tick, reading
FROM shown
WHERE metric_name = 'log_segments'
   OR metric_name IN ('topic_messages_in_rate', 'topic_bytes_in_rate', 'topic_bytes_out_rate') AND period = 'OneMinute'
