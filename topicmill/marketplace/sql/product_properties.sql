-- uses: file_products
SELECT name, category, count(*) AS file_count, count(DISTINCT product_id) AS id_count
FROM file_products
GROUP BY name, category
