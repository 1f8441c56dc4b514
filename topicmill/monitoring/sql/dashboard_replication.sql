-- uses: minute_readings
SELECT metric_name AS panel, labels, env, instance, tick, reading AS panel_value
FROM minute_readings
WHERE metric_name = 'replication_max_lag'
   OR period = 'OneMinute' AND metric_name IN (
       'replication_bytes_in_rate', 'replication_bytes_out_rate', 'fetcher_bytes_rate', 'fetcher_requests_rate')
