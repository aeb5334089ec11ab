SELECT date_trunc('hour', created_at) AS dt, currency, count(*) AS tx_count, sum(amount)::BIGINT AS total_amount
FROM {{purchase_rows}} GROUP BY ALL
