-- uses: file_products
SELECT product_id, file_id, loaded_at, name, category, price_amount, available,
       count(*) OVER (PARTITION BY product_id) AS version_count
FROM file_products
WHERE is_published
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, file_id DESC) = 1
