SELECT transaction_id, user_id, amount, currency, lag(transaction_id) OVER charges AS previous_transaction_id,
    date_sub('second', lag(created_at) OVER charges, created_at) AS gap_seconds
FROM {{purchase_rows}} WHERE epoch_us(created_at) > 0
WINDOW charges AS (PARTITION BY user_id, amount, currency ORDER BY created_at, transaction_id)
QUALIFY created_at <= lag(created_at) OVER charges + INTERVAL 60 SECONDS
