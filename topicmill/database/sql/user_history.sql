-- uses: counted_changes
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY lsn))::INTEGER AS version_no,
       after_row.name AS name, after_row.private_info AS private_info, lsn AS from_lsn, until_lsn, ended_by
FROM (
    SELECT *, lead(lsn) OVER in_order AS until_lsn, lead(op) OVER in_order AS ended_by
    FROM counted_changes
    WHERE op IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY lsn)
)
WHERE op <> 'd'
