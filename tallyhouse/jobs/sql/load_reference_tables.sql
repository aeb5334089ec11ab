WITH lines AS {{sound_lines}}, entries AS (
    SELECT feed AS table_name, coalesce(doc ->> 'user_id', '0')::BIGINT::VARCHAR AS row_key,
        coalesce(doc ->> 'user_uuid', '') AS user_uuid,
        coalesce(doc ->> 'is_test_user', '0')::BOOLEAN::INT AS is_test_user
    FROM lines WHERE feed = 'users'
    UNION ALL BY NAME
    SELECT feed AS table_name, coalesce(doc ->> 'test_user_uuid', '') AS row_key FROM lines WHERE feed = 'test_users'
    UNION ALL BY NAME
    SELECT feed AS table_name, coalesce(doc ->> 'promo_code_id', '0')::BIGINT::VARCHAR AS row_key,
        coalesce(doc ->> 'code', '') AS code, coalesce(doc ->> 'max_uses', '0')::BIGINT AS max_uses,
        (doc ->> 'expiry_date')::DATE AS expiry_date
    FROM lines WHERE feed = 'promo_codes'
)
SELECT DISTINCT ON (table_name, row_key) * FROM entries
ORDER BY is_test_user DESC, user_uuid DESC, code DESC, max_uses DESC, expiry_date DESC
