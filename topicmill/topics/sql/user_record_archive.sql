-- uses: tagged_records, contract_validate
SELECT log_partition, log_offset, doc ->> '$.name' AS name, doc ->> '$.datetime' AS datetime_text
FROM tagged_records JOIN contract_validate USING (topic, log_partition, log_offset)
WHERE topic = 'user-record' AND verdict = 'valid'
