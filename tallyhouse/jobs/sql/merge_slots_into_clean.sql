SELECT * EXCLUDE (_batch_id) FROM (
    FROM {{clean_transactions}}
    UNION ALL BY NAME
    FROM {{load_transaction_slots}}
    WHERE amount <> 0 AND '' NOT IN (user_uuid, currency, transaction_type, status)
        AND user_id IN (SELECT user_id FROM {{user_flags}} WHERE is_test = 0)
)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _loaded_at DESC, _batch_id DESC NULLS LAST, user_id DESC, user_uuid DESC, amount DESC, currency DESC,
        transaction_type DESC, promo_code_id DESC NULLS LAST, status DESC, created_at DESC
) = 1
