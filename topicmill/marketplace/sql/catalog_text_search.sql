-- uses: topic_products, topic_requests
SELECT term, product_id, name, request_count
FROM (SELECT term, count(*) AS request_count FROM topic_requests GROUP BY term)
JOIN topic_products ON starts_with(name, term)
