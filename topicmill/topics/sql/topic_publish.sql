SELECT log_partition AS source_partition, log_offset AS source_offset, recipient AS record_key, payload,
       row_number() OVER (PARTITION BY log_partition, recipient ORDER BY log_offset) AS key_seq
FROM (SELECT DISTINCT * FROM direct_messages)
