-- uses: file_products
SELECT category, count(DISTINCT name) AS name_count, count(DISTINCT request_id) AS request_count
FROM file_products JOIN search_requests ON name = term
GROUP BY category
