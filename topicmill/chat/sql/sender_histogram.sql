-- uses: user_statistics
SELECT user_id, message_count, least(count(*) OVER (), 1000)::INTEGER AS map_size, count(*) OVER () AS user_count
FROM user_statistics
QUALIFY row_number() OVER (ORDER BY message_count DESC, user_id DESC) <= 1000
