-- uses: finite_samples
WITH ranges AS (
    SELECT *, lag(sample_value) OVER (PARTITION BY metric_name, labels, tick ORDER BY sampled_at) AS earlier
    FROM (
        SELECT *, time_bucket(INTERVAL 15 SECOND, sampled_at) + to_seconds(15 * unnest(range(5))) AS tick
        FROM finite_samples
        WHERE ends_with(metric_name, '_total')
    )
    WHERE sampled_at <= tick AND sampled_at > tick - INTERVAL 1 MINUTE
)
SELECT metric_name, labels, tick, count(*)::INTEGER AS sample_count,
       sum(if(sample_value < earlier, sample_value, sample_value - earlier)) AS increase,
       increase / epoch(max(sampled_at) - min(sampled_at)) AS rate
FROM ranges
GROUP BY metric_name, labels, tick
HAVING count(*) > 1
