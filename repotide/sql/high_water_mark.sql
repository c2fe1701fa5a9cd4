-- The user cursor: largest stored user id, 0 on an empty table.
SELECT CAST(coalesce(max(user_id), 0) AS BIGINT) AS last_user_id FROM raw_users
