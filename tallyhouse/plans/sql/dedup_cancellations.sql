SELECT original_transaction_id, reason, cancelled_at, refund_amount, min(cancellation_id) AS cancellation_id,
    count(*) AS deliveries, count(*) FILTER (_source = 'batch_s3') AS file_deliveries,
    count(*) FILTER (_source = 'stream_kafka') AS stream_deliveries, min(_loaded_at) AS first_loaded_at
FROM {{cancellation_deliveries}} GROUP BY ALL
