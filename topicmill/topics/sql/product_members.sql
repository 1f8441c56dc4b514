-- The members of every distinct valid product document.
-- uses: product_verdicts
SELECT text, product ->> '$.product_id' AS product_id, product ->> '$.name' AS name,
       product ->> '$.description' AS description, product ->> '$.category' AS category,
       product ->> '$.store_id' AS store_id, product ->> '$.updated_at' AS updated_at,
       try_cast(product ->> '$.price.amount' AS DECIMAL(18, 2)) AS price_amount,
       product ->> '$.price.currency' AS currency,
       try_cast(product ->> '$.stock.available' AS INTEGER) AS available,
       try_cast(product ->> '$.stock.reserved' AS INTEGER) AS reserved,
       json_array_length(product ->> '$.tags')::INTEGER AS tag_count,
       json_array_length(product ->> '$.images')::INTEGER AS image_count,
       len(json_keys(product ->> '$.specifications'))::INTEGER AS spec_count
FROM product_verdicts
WHERE verdict = 'valid'
