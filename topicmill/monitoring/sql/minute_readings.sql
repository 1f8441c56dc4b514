-- Each series' latest sample within the five minutes up to every whole minute.
-- uses: finite_samples
SELECT * RENAME (sample_value AS reading)
FROM (SELECT *, date_trunc('minute', sampled_at) + to_minutes(unnest(range(6))) AS tick FROM finite_samples)
WHERE sampled_at <= tick AND sampled_at > tick - INTERVAL 5 MINUTE
QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY metric_name, labels, tick)
