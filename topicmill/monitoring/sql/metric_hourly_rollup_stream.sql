-- uses: finite_samples
SELECT metric_name, labels, date_trunc('hour', sampled_at) AS hour_start, count(*) AS sample_count,
       min(sample_value) AS min_value, max(sample_value) AS max_value, avg(sample_value) AS mean_value,
       arg_max(sample_value, sampled_at) AS latest_value
FROM finite_samples
GROUP BY ALL
