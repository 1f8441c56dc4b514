-- Spreads the name of every user without a lesser neighbour; the least name to arrive is the circle's.
-- uses: line_events
WITH RECURSIVE links AS (
    SELECT user_id, recipient_id AS partner FROM line_events WHERE user_id <> recipient_id
    INTERSECT
    SELECT recipient_id, user_id FROM line_events
), people AS (
    SELECT user_id, count(partner) AS link_count, min(partner) AS least_partner
    FROM (SELECT user_id FROM line_events UNION SELECT recipient_id FROM line_events)
    LEFT JOIN links USING (user_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), reached AS (
    SELECT user_id, user_id AS origin FROM people WHERE coalesce(user_id < least_partner, true)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (user_id) WHERE partner > origin
)
SELECT user_id, min(origin) AS community_id, count(*) OVER (PARTITION BY min(origin)) AS community_size, link_count
FROM people JOIN reached USING (user_id)
GROUP BY user_id, link_count
