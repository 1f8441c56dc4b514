-- Every message with the list update in force and whether that blocks it.
-- uses: message_records, effective_lists
SELECT m.*, coalesce(list_contains(l.senders, m.from_user), false) AS is_blocked,
       l.log_partition AS update_partition, l.log_offset AS update_offset, l.log_time AS update_time
FROM message_records m
ASOF LEFT JOIN effective_lists l ON m.recipient = l.recipient AND m.log_time >= l.log_time
WHERE m.status = 'ok'
