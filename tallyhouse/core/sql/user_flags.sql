SELECT user_id, max(is_test_user) AS is_test FROM users GROUP BY user_id
