-- uses: moderated_messages
SELECT log_partition, log_offset, log_time::DATE AS sent_day, recipient, from_user,
       text_then AS message, hits_then AS mask_count
FROM moderated_messages
WHERE NOT is_blocked
