-- uses: finite_samples
SELECT metric_name, labels, env, arg_max(sample_value, sampled_at) AS current_value,
       row_number() OVER (PARTITION BY metric_name, env ORDER BY current_value DESC, labels) AS series_rank
FROM finite_samples
WHERE sampled_at > end_at - INTERVAL 5 MINUTE
GROUP BY metric_name, labels, env
