SELECT message_id, transaction_id, try_cast(regexp_extract(user_id, '^\d+$') AS UINTEGER)::BIGINT AS user_id,
    coalesce(user_uuid, '') AS user_uuid, coalesce(amount, 0) AS amount, coalesce(currency, '') AS currency,
    coalesce(transaction_type, '') AS transaction_type, promo_code_id, coalesce(status, '') AS status,
    made_at AS created_at, strftime(made_at, 'stream_%Y-%m-%d') AS _batch_id,
    'stream_kafka' AS _source, received_at AS _loaded_at
FROM (SELECT *, make_timestamp(coalesce(created_at, 0) * 1000000) AS made_at FROM {{topic_events}})
WHERE event_kind = 'transaction' AND transaction_id IS NOT NULL
