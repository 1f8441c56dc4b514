-- uses: tagged_records, product_verdicts
SELECT topic, log_partition, log_offset,
       CASE WHEN schema_id IS DISTINCT FROM 1 OR doc IS NULL THEN 'undecodable'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN (doc ->> '$.name') IS NULL OR (doc ->> '$.datetime') IS NULL THEN 'missing_required'
            WHEN NOT list_has_all(['name', 'datetime'], json_keys(doc)) THEN 'extra_member'
            WHEN NOT list_has_all(['VARCHAR'], json_type(doc, '$.*')) THEN 'wrong_type'
            ELSE 'valid' END AS verdict
FROM tagged_records
WHERE topic = 'user-record'
UNION ALL
SELECT topic, log_partition, log_offset, coalesce(verdict, 'undecodable')
FROM tagged_records
LEFT JOIN product_verdicts ON text = if(schema_id = 2, json_text, NULL)
WHERE topic = 'public-product'
