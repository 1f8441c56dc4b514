-- uses: minute_readings
SELECT env, topic, client_id, instance, tick,
       sum(reading) FILTER (metric_name = 'consumer_records_lag') AS records_lag,
       sum(reading) FILTER (metric_name = 'consumer_fetch_size_avg') AS fetch_size,
       sum(reading) FILTER (metric_name = 'consumer_bytes_rate') AS bytes_rate,
       sum(reading) FILTER (metric_name = 'consumer_records_rate') AS records_rate
FROM minute_readings
GROUP BY env, topic, client_id, instance, tick
HAVING coalesce(records_lag, fetch_size, bytes_rate, records_rate) IS NOT NULL
