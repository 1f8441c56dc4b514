-- For each recipient and moment with usable updates, the one that holds from then on.
-- uses: list_records
SELECT * REPLACE (coalesce(senders, []) AS senders)
FROM list_records
WHERE status <> 'malformed' AND recipient IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recipient, log_time ORDER BY log_partition DESC, log_offset DESC) = 1
