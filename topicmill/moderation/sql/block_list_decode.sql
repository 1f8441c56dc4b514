-- uses: list_records
SELECT log_partition, log_offset, recipient, status, len(senders)::INTEGER AS sender_count,
       if(len(senders) = 0, '', array_to_string(senders, ',')) AS senders
FROM list_records
