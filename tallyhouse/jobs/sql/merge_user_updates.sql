SELECT user_id, coalesce(later.user_uuid, earlier.user_uuid) AS user_uuid,
    coalesce(later.is_test_user, earlier.is_test_user) AS is_test_user, timezone('UTC', inserted_at) AS updated_at,
    CASE WHEN earlier.user_uuid IS NULL THEN 'inserted'
        WHEN earlier.user_uuid <> later.user_uuid OR earlier.is_test_user <> later.is_test_user THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM (SELECT DISTINCT ON (user_id) * FROM users ORDER BY is_test_user DESC, user_uuid DESC) AS earlier
FULL JOIN (SELECT DISTINCT ON (user_id) * FROM user_updates ORDER BY inserted_at DESC, update_seq DESC) AS later
USING (user_id)
