-- uses: user_history
SELECT user_id, name, private_info, from_lsn AS lsn FROM user_history WHERE until_lsn IS NULL
