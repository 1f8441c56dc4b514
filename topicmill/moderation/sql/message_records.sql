-- The distinct message records, each with its status and, if it is readable, its sender and text.
SELECT log_partition, log_offset, log_time AT TIME ZONE 'UTC' AS log_time, recipient,
       CASE WHEN payload IS NULL OR json_type(doc) = 'NULL' THEN 'empty'
            WHEN json_type(doc) = 'OBJECT'
                 AND coalesce(json_type(doc, '$.message'), 'NULL') IN ('VARCHAR', 'NULL')
                 AND coalesce(json_type(doc, '$.fromUser'), 'NULL') IN ('VARCHAR', 'NULL') THEN 'ok'
            ELSE 'malformed' END AS status,
       if(status = 'ok', doc ->> '$.fromUser', NULL) AS from_user,
       if(status = 'ok', doc ->> '$.message', NULL) AS message
FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS doc FROM direct_messages)
