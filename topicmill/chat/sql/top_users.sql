-- uses: user_statistics
SELECT (row_number() OVER (ORDER BY message_count DESC, user_id DESC))::INTEGER AS user_rank, *
FROM user_statistics
QUALIFY user_rank <= 5
