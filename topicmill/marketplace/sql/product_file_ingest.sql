-- uses: product_members
SELECT file_id,
       CASE WHEN name IS NOT NULL THEN 'loaded'
            WHEN json_type(try_cast(file_text AS JSON)) = 'NULL' THEN 'skipped'
            ELSE 'rejected' END AS status,
       name AS record_key, product_id, category, store_id, updated_at, price_amount, currency, available, reserved,
       tag_count, image_count, spec_count
FROM product_files LEFT JOIN product_members ON file_text = text
