SELECT created_at::DATE AS date, is_test, transaction_type, status,
    count(*) AS tx_count, sum(amount)::BIGINT AS total_amount
FROM {{deliveries}} JOIN {{user_flags}} USING (user_id) GROUP BY ALL
