-- uses: line_events
SELECT user_id, count(*) AS message_count, count(DISTINCT recipient_id) AS recipient_count
FROM line_events
WHERE user_id IS NOT NULL
GROUP BY user_id
