-- uses: tagged_records
SELECT generate_subscripts(names, 1)::INTEGER AS item_no, unnest(names) AS name, log_time, log_partition, log_offset
FROM (
    SELECT *, doc ->> '$[*]' AS names
    FROM tagged_records
    WHERE topic = 'recommendation' AND schema_id = 5
      AND json_type(doc) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$[*]'))
    ORDER BY log_time DESC, log_partition DESC, log_offset DESC
    LIMIT 1
)
