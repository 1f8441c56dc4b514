-- uses: message_records
WITH messages AS (SELECT * FROM message_records WHERE status = 'ok'),
senders AS (
    SELECT from_user AS user_id, count(*) AS message_count, count(DISTINCT recipient) AS recipient_count,
           row_number() OVER (ORDER BY count(*) DESC, from_user DESC) AS place
    FROM messages WHERE from_user IS NOT NULL GROUP BY from_user
)
SELECT * EXCLUDE (place), if(place <= 5, place, NULL)::INTEGER AS top_rank,
       (SELECT count(*) FROM messages) AS total_messages,
       (SELECT count(DISTINCT recipient) FROM messages) AS total_recipients
FROM senders
