SELECT message_id, NULL::BIGINT AS cancellation_id, original_transaction_id, coalesce(reason, '') AS reason,
    instant AS cancelled_at, coalesce(refund_amount, 0) AS refund_amount, instant::DATE AS _batch_date,
    'stream_kafka' AS _source, received_at AS _loaded_at
FROM {{topic_events}} AS events JOIN {{readable_times}} ON raw_text = events.cancelled_at
WHERE event_kind = 'cancellation' AND original_transaction_id IS NOT NULL
