-- uses: message_records, moderated_messages
SELECT r.log_time::DATE AS sent_day, count(*) AS received,
       count(*) FILTER (r.status <> 'ok') AS unreadable,
       count(*) FILTER (is_blocked) AS blocked,
       count(*) FILTER (NOT is_blocked) AS delivered,
       count(*) FILTER (NOT is_blocked AND hits_then > 0) AS masked
FROM message_records r
LEFT JOIN moderated_messages USING (log_partition, log_offset)
GROUP BY sent_day
