-- uses: moderated_messages, block_lists_current
SELECT log_partition, log_offset, is_blocked AS blocked_then, b.recipient IS NOT NULL AS blocked_now, hits_then, hits_now
FROM moderated_messages m
LEFT JOIN block_lists_current b ON m.recipient = b.recipient AND m.from_user = b.blocked_sender
WHERE blocked_then <> blocked_now OR hits_then <> hits_now
