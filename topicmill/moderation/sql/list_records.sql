-- The distinct block-list updates, each with its status and, for a list, its names.
SELECT log_partition, log_offset, log_time AT TIME ZONE 'UTC' AS log_time, recipient,
       CASE WHEN payload IS NULL THEN 'delete'
            WHEN json_type(doc) = 'NULL' THEN 'list'
            WHEN json_type(doc) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$[*]')) THEN 'list'
            ELSE 'malformed' END AS status,
       CASE WHEN status = 'list' THEN list_sort(list_distinct(doc ->> '$[*]')) END AS senders
FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS doc FROM block_list_updates)
