-- uses: minute_readings, metric_ratio
SELECT 'topic_size' AS panel, env, topic AS item, tick, sum(reading) AS panel_value
FROM minute_readings WHERE metric_name = 'log_size_bytes' GROUP BY ALL
UNION ALL
SELECT 'broker_size', env, instance, tick, sum(reading)
FROM minute_readings WHERE metric_name = 'log_size_bytes' GROUP BY ALL
UNION ALL
SELECT 'topic_size_unreplicated', env, topic, tick, sum(ratio)
FROM metric_ratio WHERE ratio IS NOT NULL GROUP BY ALL
