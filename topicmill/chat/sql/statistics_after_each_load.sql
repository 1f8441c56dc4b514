-- Every sender's statistics over all loads up to each load.
-- uses: line_events
SELECT l.batch_no, user_id, count(*) FILTER (e.batch_no = l.batch_no) AS new_messages,
       count(*) AS message_count, count(DISTINCT recipient_id) AS recipient_count
FROM (SELECT DISTINCT batch_no FROM chat_lines) l
JOIN line_events e ON e.batch_no <= l.batch_no
WHERE user_id IS NOT NULL
GROUP BY l.batch_no, user_id
