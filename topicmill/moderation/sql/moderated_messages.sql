-- Every screened message with its text masked by the words of its own time and by today's.
-- uses: screened_messages, message_pieces
SELECT m.*,
       coalesce(t.text_then, m.message) AS text_then, coalesce(t.hits_then, 0)::INTEGER AS hits_then,
       coalesce(t.text_now, m.message) AS text_now, coalesce(t.hits_now, 0)::INTEGER AS hits_now
FROM screened_messages m
LEFT JOIN (
    SELECT log_partition, log_offset,
           string_agg(if(hit_then, '****', piece), '' ORDER BY place) AS text_then, count_if(hit_then) AS hits_then,
           string_agg(if(hit_now, '****', piece), '' ORDER BY place) AS text_now, count_if(hit_now) AS hits_now
    FROM message_pieces
    GROUP BY ALL
) t USING (log_partition, log_offset)
