SELECT (doc ->> 'cancellation_id')::BIGINT AS cancellation_id,
    coalesce(doc ->> 'original_transaction_id', '0')::BIGINT AS original_transaction_id,
    coalesce(doc ->> 'reason', '') AS reason,
    instant AS cancelled_at,
    coalesce(doc ->> 'refund_amount', '0')::INT AS refund_amount,
    batch::DATE AS _batch_date, 'batch_s3' AS _source, TIMESTAMP '2026-06-01' AS _loaded_at
FROM {{sound_lines}} JOIN {{readable_times}} ON raw_text = (doc ->> 'cancelled_at')
WHERE feed = 'cancellations'
    AND batch NOT IN (SELECT _batch_date::VARCHAR FROM cancellations_raw WHERE _source = 'batch_s3')
