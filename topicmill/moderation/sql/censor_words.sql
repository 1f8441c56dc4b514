-- uses: moderated_messages
SELECT log_partition, log_offset, text_now AS message, hits_now AS mask_count FROM moderated_messages
