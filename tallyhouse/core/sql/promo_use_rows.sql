SELECT * FROM {{clean_rows}} WHERE status = 'completed' AND promo_code_id IS NOT NULL
