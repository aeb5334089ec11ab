SELECT created_at::DATE AS date, count(*) AS tx_count,
    count(*) FILTER (transaction_id IN (SELECT original_transaction_id FROM cancellations_raw)) AS cancelled_count,
    100 * cancelled_count / tx_count AS cancel_pct
FROM {{clean_rows}} GROUP BY 1
