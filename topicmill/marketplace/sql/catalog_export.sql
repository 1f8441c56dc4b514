-- uses: topic_products
SELECT product_id, name, description, category, price_amount, tag_count, image_count, spec_count FROM topic_products
