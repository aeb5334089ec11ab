SELECT * FROM {{complete_rows}} WHERE user_id IN (SELECT user_id FROM {{user_flags}} WHERE is_test = 0)
