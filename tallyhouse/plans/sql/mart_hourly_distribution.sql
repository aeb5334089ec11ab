SELECT date_trunc('hour', created_at) AS dt, transaction_type, currency,
    count(*) AS tx_count, sum(amount)::BIGINT AS total_amount
FROM {{clean_rows}} WHERE amount > 0 OR transaction_type = 'transfer' GROUP BY ALL
