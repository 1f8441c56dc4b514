-- uses: tagged_records
SELECT topic, log_partition, log_offset,
       CASE WHEN payload IS NULL THEN 'null_payload'
            WHEN schema_id IS NULL THEN 'bad_tag'
            WHEN schema_name IS NULL THEN 'unknown_schema'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) <> kind THEN 'wrong_shape'
            ELSE 'ok' END AS status,
       schema_id, schema_name, if(status IN ('ok', 'wrong_shape'), json_text, NULL) AS json_text
FROM tagged_records
LEFT JOIN (
    VALUES (1, 'user', 'OBJECT'), (2, 'product', 'OBJECT'), (3, 'ban', 'BOOLEAN'), (4, 'request', 'VARCHAR'),
           (5, 'recommendation', 'ARRAY')
) registered(id, schema_name, kind) ON id = schema_id
WHERE topic <> 'metrics'
