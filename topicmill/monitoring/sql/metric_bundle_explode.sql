WITH bundles AS (
    SELECT log_partition, log_offset, doc -> '$.*' AS entries
    FROM (SELECT DISTINCT *, try_cast(try(decode(payload)) AS JSON) AS doc FROM topic_records WHERE topic = 'metrics')
    WHERE json_type(doc) = 'OBJECT'
      AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.*'))
      AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$.*.Value'))
      AND list_has_all(['VARCHAR', 'NULL'],
                       json_type(doc, '$.*.Name') || json_type(doc, '$.*.Type') || json_type(doc, '$.*.Description'))
)
SELECT log_partition, log_offset, entry_no::INTEGER AS entry_no, entry ->> '$.Name' AS metric_name,
       entry ->> '$.Type' AS metric_type, entry ->> '$.Description' AS description,
       (entry ->> '$.Value')::DOUBLE AS metric_value
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM bundles)
WHERE regexp_matches(metric_name, '[^\t-\r\x85\p{Z}]|[\x{A0}\x{2007}\x{202F}]')
