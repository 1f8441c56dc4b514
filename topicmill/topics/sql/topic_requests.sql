-- The valid records of the request topic.
-- uses: tagged_records
SELECT log_partition, log_offset, log_time, doc ->> '$' AS term
FROM tagged_records
WHERE topic = 'client-request' AND schema_id = 4 AND json_type(doc) = 'VARCHAR'
