-- uses: statistics_after_each_load
SELECT batch_no,
       (row_number() OVER (PARTITION BY batch_no ORDER BY message_count DESC, user_id DESC))::INTEGER AS user_rank,
       user_id, message_count
FROM statistics_after_each_load
QUALIFY user_rank <= 5
