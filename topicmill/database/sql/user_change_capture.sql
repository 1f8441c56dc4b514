-- uses: counted_changes
SELECT change_id, user_id, lsn, image.name AS name, image.private_info AS private_info,
       op = 'd' AS deleted, op IS NULL AS tombstone
FROM (SELECT *, CASE WHEN op = 'd' THEN before_row WHEN op <> 'd' THEN after_row END AS image FROM counted_changes)
