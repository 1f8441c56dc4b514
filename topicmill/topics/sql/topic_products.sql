-- The valid records of the product topic.
-- uses: tagged_records, product_members
SELECT log_partition, log_offset, log_time, p.*
FROM tagged_records JOIN product_members p ON json_text = text
WHERE topic = 'public-product' AND schema_id = 2
