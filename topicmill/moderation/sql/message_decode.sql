-- uses: message_records
SELECT log_partition, log_offset, recipient, status, from_user, message FROM message_records
