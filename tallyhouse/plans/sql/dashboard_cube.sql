SELECT date, transaction_type, currency, status, count(*) AS tx_count, count(DISTINCT user_id) AS user_count,
    if(currency IS NULL, NULL, sum(amount)::BIGINT) AS total_amount
FROM (SELECT *, created_at::DATE AS date FROM {{clean_rows}} WHERE amount > 0 OR transaction_type = 'transfer')
GROUP BY CUBE (date, transaction_type, currency, status) HAVING tx_count > 0
