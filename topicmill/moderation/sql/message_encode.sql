-- uses: message_records
SELECT log_partition, log_offset, recipient AS record_key,
       json_object('message', message, 'fromUser', from_user)::VARCHAR AS payload
FROM message_records
WHERE status = 'ok'
