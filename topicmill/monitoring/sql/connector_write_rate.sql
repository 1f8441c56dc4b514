-- uses: counter_rate, finite_samples
SELECT env, connector, count(*) AS tick_count, avg(rate) AS mean_rate, max(rate) AS peak_rate
FROM (
    SELECT env, connector, tick, sum(rate) AS rate
    FROM counter_rate JOIN (SELECT DISTINCT labels, env, connector FROM finite_samples) USING (labels)
    WHERE metric_name = 'source_records_written_total'
    GROUP BY ALL
)
GROUP BY env, connector
