-- The verdict of the product contract on every distinct document among the files and the topic records.
-- uses: tagged_records
WITH documents AS (
    SELECT text, try_cast(text AS JSON) AS doc
    FROM (SELECT file_text AS text FROM product_files UNION SELECT json_text FROM tagged_records WHERE schema_id = 2)
)
SELECT text, doc AS product,
       CASE WHEN doc IS NULL THEN 'undecodable'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN (doc ->> '$.product_id') IS NULL OR (doc ->> '$.name') IS NULL THEN 'missing_required'
            WHEN NOT list_has_all(
                ['product_id', 'name', 'description', 'price', 'category', 'brand', 'stock', 'sku', 'tags', 'images',
                 'specifications', 'created_at', 'updated_at', 'index', 'store_id'], json_keys(doc)) THEN 'extra_member'
            WHEN list_has_all(
                     ['VARCHAR', 'NULL'],
                     json_type(doc, ['$.product_id', '$.name', '$.description', '$.price.currency', '$.category',
                                     '$.brand', '$.sku', '$.created_at', '$.updated_at', '$.index', '$.store_id'])
                     || json_type(doc, '$.tags[*]') || json_type(doc, '$.specifications.*')
                     || json_type(doc, '$.images[*].url') || json_type(doc, '$.images[*].alt'))
                 AND list_has_all(
                     ['OBJECT', 'NULL'],
                     json_type(doc, ['$.price', '$.stock', '$.specifications']) || json_type(doc, '$.images[*]'))
                 AND list_has_all(['ARRAY', 'NULL'], json_type(doc, ['$.tags', '$.images']))
                 AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, ['$.price.amount']))
                 AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, ['$.stock.available', '$.stock.reserved']))
                 AND list_count(doc ->> ['$.stock.available', '$.stock.reserved'])
                     = list_count(try_cast(doc ->> ['$.stock.available', '$.stock.reserved'] AS INTEGER[]))
                THEN 'valid'
            ELSE 'wrong_type' END AS verdict
FROM documents
