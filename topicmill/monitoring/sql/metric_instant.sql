-- uses: minute_readings
SELECT metric_name, labels, tick, reading, sampled_at FROM minute_readings
