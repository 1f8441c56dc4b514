-- uses: line_events
SELECT count(*) AS message_count, count(DISTINCT user_id) AS sender_count,
       count(DISTINCT recipient_id) AS recipient_count, (SELECT count(*) FROM chat_lines) - count(*) AS rejected_lines
FROM line_events
