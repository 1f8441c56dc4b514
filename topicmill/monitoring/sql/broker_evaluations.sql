-- The service-down rule judged for every broker and minute, with the state of the minute before.
-- uses: labelled_samples, minute_readings
WITH brokers AS (
    SELECT metric_name, labels, instance, end_at, min(sampled_at) AS first_at
    FROM labelled_samples
    WHERE metric_name = 'up' AND job = 'broker'
    GROUP BY ALL
), ticks AS (
    SELECT *, unnest(generate_series(date_trunc('minute', first_at), end_at, INTERVAL 1 MINUTE)) AS tick FROM brokers
), judged AS (
    SELECT labels, t.instance, tick, reading,
           CASE WHEN coalesce(reading, 0) = 0 THEN coalesce(
               max(tick) FILTER (reading <> 0) OVER so_far + INTERVAL 1 MINUTE, min(tick) OVER so_far) END AS bad_since,
           CASE WHEN bad_since IS NULL THEN 'Normal' WHEN bad_since = tick THEN 'Pending' ELSE 'Firing' END AS alert_state
    FROM ticks t LEFT JOIN minute_readings USING (metric_name, labels, tick)
    WHERE tick >= first_at
    WINDOW so_far AS (PARTITION BY labels ORDER BY tick)
)
SELECT *, CASE lag(alert_state) OVER (PARTITION BY labels ORDER BY tick) || ' to ' || alert_state
              WHEN 'Pending to Firing' THEN 'FIRING' WHEN 'Firing to Normal' THEN 'RESOLVED' END AS notice
FROM judged
