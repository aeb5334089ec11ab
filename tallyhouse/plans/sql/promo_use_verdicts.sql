SELECT transaction_id, promo_code_id, user_id, created_at,
    row_number() OVER (PARTITION BY promo_code_id ORDER BY created_at, transaction_id) AS use_number,
    code IS NOT NULL AS is_known, created_at::DATE > expiry_date AS after_expiry, use_number > max_uses AS over_limit
FROM {{promo_use_rows}} LEFT JOIN {{current_promos}} USING (promo_code_id)
