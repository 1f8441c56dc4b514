-- The words whose last update blocks them.
SELECT word, marker, log_time AT TIME ZONE 'UTC' AS updated_at, regexp_full_match(word, '\w+') AS matchable
FROM blocked_word_updates
WHERE word IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY word ORDER BY log_time DESC, log_partition DESC, log_offset DESC) = 1
    AND marker IS NOT NULL
