-- uses: line_events
SELECT l.batch_no, count(line_id) AS total_messages, count(DISTINCT recipient_id) AS total_recipients
FROM (SELECT DISTINCT batch_no FROM chat_lines) l
LEFT JOIN line_events e ON e.batch_no <= l.batch_no
GROUP BY l.batch_no
