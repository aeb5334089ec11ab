SELECT reference_kind, missing_id, count(*) AS row_count,
    min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM (
    SELECT 'user' AS reference_kind, user_id AS missing_id, _loaded_at
    FROM {{deliveries}} ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'promo', promo_code_id, _loaded_at FROM {{deliveries}} ANTI JOIN promo_codes USING (promo_code_id)
    UNION ALL
    SELECT 'transaction', original_transaction_id, _loaded_at FROM {{cancellation_deliveries}}
    WHERE original_transaction_id NOT IN (SELECT transaction_id FROM transactions_raw)
) WHERE missing_id IS NOT NULL GROUP BY ALL
