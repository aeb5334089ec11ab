WITH purchases AS (
    SELECT transaction_id, user_id AS buyer, amount_tgrk,
        row_number() OVER (PARTITION BY user_id ORDER BY created_at, transaction_id) = 1 AS is_first,
        transaction_id IN (SELECT original_transaction_id FROM cancellations_raw) AS was_cancelled
    FROM {{priced_purchases}}
)
SELECT promo_code_id, count(*) AS attempts, count(buyer) AS purchases, count(DISTINCT buyer) AS buyers,
    count(*) FILTER (is_first) AS first_time_buyers, count(*) FILTER (was_cancelled) AS cancelled_purchases,
    sum(amount_tgrk) AS gross_tgrk
FROM {{clean_rows}} LEFT JOIN purchases USING (transaction_id)
WHERE transaction_type = 'purchase' AND amount > 0 AND promo_code_id IS NOT NULL GROUP BY ALL
