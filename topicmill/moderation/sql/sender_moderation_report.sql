-- uses: moderated_messages
SELECT from_user, count(*) AS sent, count(DISTINCT recipient) AS recipient_count,
       count(*) FILTER (is_blocked) AS blocked,
       count(DISTINCT recipient) FILTER (is_blocked) AS blocker_count,
       count(*) FILTER (NOT is_blocked AND hits_then > 0) AS masked
FROM moderated_messages
WHERE from_user IS NOT NULL
GROUP BY from_user
