-- uses: screened_messages
SELECT log_partition, log_offset, log_time, recipient, from_user, update_partition, update_offset, update_time
FROM screened_messages
WHERE is_blocked
