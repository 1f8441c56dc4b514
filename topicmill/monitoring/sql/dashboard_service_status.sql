-- uses: finite_samples
SELECT instance, sampled_at AS last_seen, sample_value AS last_reading,
       CASE sample_value WHEN 1 THEN 'up' WHEN 0 THEN 'down' END AS status,
       sampled_at <= end_at - INTERVAL 5 MINUTE AS stale
FROM finite_samples
WHERE metric_name = 'up'
QUALIFY row_number() OVER (PARTITION BY instance ORDER BY sampled_at DESC, sample_value DESC) = 1
