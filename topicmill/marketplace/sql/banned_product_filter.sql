-- uses: file_products
SELECT file_id, loaded_at, product_id, name, category, store_id FROM file_products WHERE is_published
