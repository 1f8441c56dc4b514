-- uses: counted_changes, user_table_merge
WITH snapshot AS (
    SELECT user_id, after_row.name AS name, after_row.private_info AS private_info
    FROM counted_changes
    WHERE op = 'r'
    QUALIFY lsn = max(lsn) OVER (PARTITION BY user_id)
)
SELECT coalesce(o.user_id, n.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       o.name AS old_name, o.private_info AS old_private_info, n.name AS new_name, n.private_info AS new_private_info
FROM snapshot o FULL JOIN user_table_merge n ON o.user_id = n.user_id
WHERE difference <> 'changed' OR o.name IS DISTINCT FROM n.name OR o.private_info IS DISTINCT FROM n.private_info
