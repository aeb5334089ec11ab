WITH accounts AS (
    SELECT user_id, max(is_test_user) AS flag,
        lower(first(user_uuid ORDER BY is_test_user DESC, user_uuid DESC)) AS uuid
    FROM users GROUP BY user_id
), listed AS (
    SELECT lower(test_user_uuid) AS wanted FROM test_users
), counted AS (
    SELECT wanted AS user_uuid, wanted IN (FROM listed) AS is_listed,
        (SELECT count(*) FROM accounts WHERE uuid = wanted AND flag <> 0) AS flagged_users,
        (SELECT count(*) FROM accounts WHERE uuid = wanted AND flag = 0) AS unflagged_users,
        (SELECT count(*) FROM transactions_raw AS raw WHERE lower(raw.user_uuid) = wanted) AS raw_rows
    FROM (FROM listed UNION SELECT uuid FROM accounts WHERE flag <> 0) WHERE wanted <> ''
)
SELECT *, CASE WHEN NOT is_listed THEN 'not_listed'
    WHEN flagged_users + unflagged_users = 0 THEN 'no_such_user'
    WHEN unflagged_users > 0 THEN 'not_flagged'
    ELSE 'agreed' END AS verdict
FROM counted
