-- Each message that is not blank, with its fields; they are null if it is broken.
WITH messages AS (
    SELECT message_id, timezone('UTC', received_at) AS received_at, payload,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
    FROM topic_messages WHERE regexp_matches(payload, '[^ \t\r\n]')
), faulty AS (
    SELECT message_id FROM (SELECT *, doc ->> field AS text FROM messages, {{typed_fields}} WHERE feed = 'topic')
    WHERE NOT regexp_full_match(text, shape) OR try_cast(text AS DOUBLE) NOT BETWEEN lowest AND highest
)
SELECT message_id, received_at, payload, doc IS NULL AS is_broken, doc ->> '_source' AS event_kind,
    (doc ->> 'transaction_id')::BIGINT AS transaction_id,
    doc ->> 'user_id' AS user_id,
    doc ->> 'user_uuid' AS user_uuid,
    (doc ->> 'amount')::INT AS amount,
    doc ->> 'currency' AS currency,
    doc ->> 'transaction_type' AS transaction_type,
    (doc ->> 'promo_code_id')::BIGINT AS promo_code_id,
    doc ->> 'status' AS status,
    (doc ->> 'created_at')::BIGINT AS created_at,
    (doc ->> 'original_transaction_id')::BIGINT AS original_transaction_id,
    doc ->> 'reason' AS reason,
    doc ->> 'cancelled_at' AS cancelled_at,
    (doc ->> 'refund_amount')::INT AS refund_amount,
    (doc ->> 'update_id')::BIGINT AS update_id,
    (doc ->> 'timestamp')::BIGINT AS "timestamp",
    (doc ->> 'rate_tgrk_punk')::DOUBLE AS rate_tgrk_punk,
    (doc ->> 'rate_tgrk_rub')::DOUBLE AS rate_tgrk_rub
FROM (SELECT * REPLACE (if(message_id IN (FROM faulty), NULL, doc) AS doc) FROM messages)
