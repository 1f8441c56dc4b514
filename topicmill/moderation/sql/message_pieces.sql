-- Every text cut into words and what lies between them, each marked if blocked when sent and if blocked now.
-- uses: message_records, word_dictionary
WITH pieces AS (
    SELECT log_partition, log_offset, log_time, from_user, unnest(cut) AS piece, generate_subscripts(cut, 1) AS place
    FROM (SELECT *, regexp_extract_all(message, '\w+|\W+') AS cut FROM message_records)
), history AS (
    SELECT word, log_time AT TIME ZONE 'UTC' AS since, marker
    FROM blocked_word_updates
    WHERE regexp_full_match(word, '\w+')
    QUALIFY row_number() OVER (PARTITION BY word, log_time ORDER BY log_partition DESC, log_offset DESC) = 1
)
SELECT pieces.*, history.marker IS NOT NULL AS hit_then,
       piece IN (SELECT word FROM word_dictionary WHERE matchable) AS hit_now
FROM pieces ASOF LEFT JOIN history ON piece = word AND log_time >= since
