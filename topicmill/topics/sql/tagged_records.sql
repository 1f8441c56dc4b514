-- The distinct records, with the schema id and the JSON of those that carry a tag.
SELECT * REPLACE (log_time AT TIME ZONE 'UTC' AS log_time),
       CASE WHEN octet_length(payload) >= 5 AND hex(payload[1:1]) = '00'
            THEN ('0x' || hex(payload[2:5]))::BIGINT END AS schema_id,
       try(decode(payload[6:])) AS json_text,
       try_cast(json_text AS JSON) AS doc
FROM (SELECT DISTINCT * FROM topic_records)
