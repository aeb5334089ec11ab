SELECT message_id::VARCHAR AS origin, if(is_broken, 'broken_message', 'unreadable_time') AS reason, payload,
    'stream_kafka' AS _source, received_at AS _loaded_at
FROM {{topic_events}} ANTI JOIN {{readable_times}} ON raw_text = cancelled_at
WHERE is_broken OR event_kind = 'cancellation' AND original_transaction_id IS NOT NULL AND cancelled_at IS NOT NULL
