SELECT transaction_id, user_id, currency, created_at, signed_amount,
    row_number() OVER statement AS entry_no, (sum(signed_amount) OVER statement)::BIGINT AS running_spend
FROM {{revenue_rows}}
WINDOW statement AS (PARTITION BY user_id, currency ORDER BY created_at, transaction_id)
