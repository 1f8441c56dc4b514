-- uses: topic_products, topic_requests
WITH requested AS (
    SELECT category, min(greatest(p.log_time, r.log_time)) AS since
    FROM topic_products p JOIN topic_requests r ON name = term
    GROUP BY category
)
SELECT name, min(greatest(log_time, since)) AS candidate_since
FROM topic_products p JOIN requested r ON p.category IS NOT DISTINCT FROM r.category
GROUP BY name
