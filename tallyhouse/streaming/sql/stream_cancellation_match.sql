SELECT cancelled.message_id, original_transaction_id, cancelled_at, refund_amount,
    made.message_id AS matched_message_id, amount, currency,
    date_sub('second', created_at, cancelled_at) AS seconds_to_cancel
FROM {{streamed_cancellations}} AS cancelled LEFT JOIN {{streamed_transactions}} AS made
    ON transaction_id = original_transaction_id AND created_at BETWEEN cancelled_at - INTERVAL 72 HOURS AND cancelled_at
QUALIFY row_number() OVER (PARTITION BY cancelled.message_id ORDER BY created_at DESC, made.message_id DESC) = 1
