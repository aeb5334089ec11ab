SELECT message_id, lookup_time, transaction_id, user_id, user_uuid, amount, currency, transaction_type,
    promo_code_id, status, created_at
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, _loaded_at) AS lookup_time FROM {{complete_messages}}) AS message
WHERE 0 = coalesce(
    (
        SELECT first(is_test_user ORDER BY inserted_at DESC, update_seq DESC) FROM user_updates
        WHERE user_id = message.user_id AND timezone('UTC', inserted_at) <= lookup_time
    ),
    (SELECT max(is_test_user) FROM users WHERE user_id = message.user_id)
)
