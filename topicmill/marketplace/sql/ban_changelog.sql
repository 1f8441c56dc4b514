-- Each command's names in order, bans before unbans.
WITH listed AS (
    SELECT command_id, issued_at, true AS banned, unnest(ban_names) AS name, generate_subscripts(ban_names, 1) AS place
    FROM ban_commands
    UNION ALL
    SELECT command_id, issued_at, false, unnest(unban_names), generate_subscripts(unban_names, 1)
    FROM ban_commands
)
SELECT command_id, (row_number() OVER (PARTITION BY command_id ORDER BY banned DESC, place))::INTEGER AS update_no,
       issued_at AT TIME ZONE 'UTC' AS issued_at, name AS product_name, banned
FROM listed
WHERE name IS NOT NULL
