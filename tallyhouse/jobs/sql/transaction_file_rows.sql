-- The rows of all sound transaction files, loaded or not.
SELECT coalesce(doc ->> 'transaction_id', '0')::BIGINT AS transaction_id,
    try_cast(regexp_extract(doc ->> 'user_id', '^\d+$') AS UINTEGER)::BIGINT AS user_id,
    coalesce(doc ->> 'user_uuid', '') AS user_uuid,
    coalesce(doc ->> 'amount', '0')::INT AS amount,
    coalesce(doc ->> 'currency', '') AS currency,
    coalesce(doc ->> 'transaction_type', '') AS transaction_type,
    try_cast(regexp_extract(doc ->> 'promo_code_id', '^\d+$') AS UINTEGER)::BIGINT AS promo_code_id,
    coalesce(doc ->> 'status', '') AS status,
    make_timestamp(coalesce(doc ->> 'created_at', '0')::BIGINT * 1000000) AS created_at,
    batch AS _batch_id, 'batch_s3' AS _source, TIMESTAMP '2026-06-01' AS _loaded_at
FROM {{sound_lines}} WHERE feed = 'transactions'
