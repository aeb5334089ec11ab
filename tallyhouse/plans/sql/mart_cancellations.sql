SELECT cancelled_at::DATE AS date, reason, count(*) AS cancel_count, sum(refund_amount)::BIGINT AS total_refund,
    round_even(avg(date_diff('hour', created_at, cancelled_at)) * 10, 0) / 10 AS avg_hours_to_cancel
FROM {{cancellation_deliveries}}
LEFT JOIN {{timed_rows}} ON transaction_id = original_transaction_id AND created_at <= cancelled_at
GROUP BY 1, 2
