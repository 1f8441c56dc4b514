-- uses: finite_samples
SELECT labels, count(*) AS sample_count, regr_slope(sample_value, hours) AS bytes_per_hour,
       avg(sample_value) + bytes_per_hour * (24 - avg(hours)) AS forecast_bytes
FROM (SELECT *, epoch(sampled_at - end_at) / 3600 AS hours FROM finite_samples WHERE metric_name = 'log_size_bytes')
GROUP BY labels
HAVING count(*) > 1
