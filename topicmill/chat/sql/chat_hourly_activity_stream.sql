-- uses: chat_line_ingest
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS message_count,
       count(DISTINCT user_id) AS sender_count, count(DISTINCT recipient_id) AS recipient_count
FROM chat_line_ingest
WHERE sent_at >= TIMESTAMP '1970-01-01'
GROUP BY hour_start
