-- uses: statistics_after_each_load
SELECT * FROM statistics_after_each_load WHERE new_messages > 0
