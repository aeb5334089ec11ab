SELECT date, currency,
    row_number() OVER (PARTITION BY date, currency ORDER BY total_amount DESC, user_id)::INT AS spend_rank,
    user_id, tx_count, total_amount,
    total_amount / sum(total_amount) OVER (PARTITION BY date, currency) AS amount_share
FROM (
    SELECT created_at::DATE AS date, currency, user_id, count(*) AS tx_count, sum(amount)::BIGINT AS total_amount
    FROM {{purchase_rows}} GROUP BY ALL
) QUALIFY spend_rank <= 10
