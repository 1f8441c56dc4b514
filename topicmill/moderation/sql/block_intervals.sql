-- A period is a run of consecutive updates that all list the sender.
-- uses: effective_lists
WITH numbered AS (
    SELECT *, row_number() OVER updates AS update_no, lead(log_time) OVER updates AS replaced_at
    FROM effective_lists
    WINDOW updates AS (PARTITION BY recipient ORDER BY log_time)
), listed AS (
    SELECT *, update_no - row_number() OVER (PARTITION BY recipient, blocked_sender ORDER BY update_no) AS run
    FROM (SELECT recipient, log_time, replaced_at, update_no, unnest(senders) AS blocked_sender FROM numbered)
)
SELECT recipient, blocked_sender, min(log_time) AS blocked_from, arg_max_null(replaced_at, log_time) AS blocked_until
FROM listed
GROUP BY recipient, blocked_sender, run
