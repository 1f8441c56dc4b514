-- uses: tagged_records
SELECT topic, log_partition, log_offset, log_time, lower(hex(record_key)) AS key_hex,
       octet_length(payload)::INTEGER AS payload_bytes, sha256(payload) AS payload_sha256
FROM tagged_records
WHERE topic IN ('public-product', 'client-request')
