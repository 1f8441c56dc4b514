-- uses: finite_samples
SELECT labels, sampled_at, sample_value
FROM finite_samples
WHERE metric_name = 'heap_bytes' AND kind = 'used' AND sampled_at > end_at - INTERVAL 5 MINUTE
