-- uses: tagged_records
SELECT try(decode(record_key)) AS name, log_time AS banned_at
FROM tagged_records
WHERE topic = 'banned-product' AND name IS NOT NULL
  AND (payload IS NULL OR schema_id = 3 AND json_type(doc) = 'BOOLEAN')
QUALIFY row_number() OVER (PARTITION BY name ORDER BY log_time DESC, log_partition DESC, log_offset DESC) = 1
    AND (doc ->> '$') = 'true'
