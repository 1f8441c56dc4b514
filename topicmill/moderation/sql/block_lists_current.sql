-- uses: effective_lists
SELECT recipient, unnest(senders) AS blocked_sender, log_time AS updated_at
FROM (SELECT * FROM effective_lists QUALIFY log_time = max(log_time) OVER (PARTITION BY recipient))
