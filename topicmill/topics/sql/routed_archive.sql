-- uses: topic_products, topic_requests
SELECT 'product' AS kind, log_partition, log_offset, product_id, name, category FROM topic_products
UNION ALL BY NAME
SELECT 'request' AS kind, log_partition, log_offset, term AS request_text FROM topic_requests
