-- The lines that hold an event, with its members.
SELECT line_id, batch_no, doc ->> '$.user_id' AS user_id, doc ->> '$.recipient_id' AS recipient_id,
       doc ->> '$.message' AS message, try_cast(doc ->> '$.timestamp' AS BIGINT) AS millis
FROM (SELECT *, try_cast(line_text AS JSON) AS doc FROM chat_lines)
WHERE json_type(doc) = 'OBJECT'
  AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, ['$.user_id', '$.recipient_id', '$.message']))
  AND (coalesce(json_type(doc, '$.timestamp'), 'NULL') = 'NULL'
       OR json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND millis IS NOT NULL)
