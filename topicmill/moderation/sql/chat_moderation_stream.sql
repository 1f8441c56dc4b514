-- uses: moderated_messages
SELECT log_partition, log_offset, recipient, from_user, text_then AS message
FROM moderated_messages
WHERE NOT is_blocked
