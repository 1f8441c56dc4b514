-- uses: user_statistics, top_users, chat_totals
SELECT s.*, t.user_rank AS top_rank,
       (SELECT message_count FROM chat_totals) AS total_messages,
       (SELECT recipient_count FROM chat_totals) AS total_recipients
FROM user_statistics s
LEFT JOIN top_users t USING (user_id)
