-- uses: minute_readings
SELECT topic, tick, reading, count(*) AS series_count FROM minute_readings WHERE metric_name = 'log_segments' GROUP BY ALL
