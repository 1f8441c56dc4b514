-- uses: message_pieces
SELECT piece AS word, count(*) AS hit_count, count(DISTINCT (log_partition, log_offset)) AS message_count,
       count(DISTINCT from_user) AS sender_count, max(log_time) AS last_hit
FROM message_pieces
WHERE hit_then
GROUP BY piece
