-- The snapshot rows, and the first arrival of each change and tombstone after the snapshot.
SELECT *
FROM user_changes
WHERE lsn IS NOT NULL
  AND (op = 'r' OR coalesce(op, 'd') IN ('c', 'u', 'd')
                   AND coalesce(lsn > (SELECT max(lsn) FROM user_changes WHERE op = 'r'), true))
QUALIFY change_id = min(change_id) OVER (PARTITION BY user_id, lsn, op IS NULL)
