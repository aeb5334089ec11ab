SELECT cancelled.*,
    CASE WHEN transaction_id IS NOT NULL THEN 'clean'
        WHEN original_transaction_id IN (SELECT transaction_id FROM transactions_raw) THEN 'raw_only'
        ELSE 'orphan' END AS match_state,
    amount, status, total_refund > abs(amount::BIGINT) AS is_over_refunded, first_cancelled_at < created_at AS is_early
FROM (
    SELECT original_transaction_id, count(*) AS cancel_count, sum(refund_amount)::BIGINT AS total_refund,
        min(cancelled_at) AS first_cancelled_at
    FROM {{dedup_cancellations}} GROUP BY ALL
) AS cancelled LEFT JOIN {{clean_rows}} ON transaction_id = original_transaction_id
