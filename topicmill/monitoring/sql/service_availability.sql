-- uses: broker_evaluations
SELECT labels, count(*) AS tick_count, count(bad_since) AS bad_ticks,
       count(*) FILTER (notice = 'FIRING') AS incident_count,
       coalesce(max(date_diff('minute', bad_since, tick) + 1), 0) AS longest_outage,
       count(*) FILTER (alert_state = 'Normal') / count(*) AS availability
FROM broker_evaluations
GROUP BY labels
