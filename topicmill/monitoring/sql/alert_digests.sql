-- uses: broker_evaluations
SELECT tick, count(*) FILTER (notice = 'FIRING') AS started, count(*) FILTER (notice = 'RESOLVED') AS resolved,
       count(*) FILTER (alert_state = 'Firing') AS firing
FROM broker_evaluations
GROUP BY tick
HAVING count(notice) > 0
