WITH messages AS MATERIALIZED (
    SELECT DISTINCT message_id, timezone('UTC', received_at) AS received_at, payload FROM topic_messages
    WHERE json_valid(payload) AND regexp_matches(payload, '^\s*\{')
)
SELECT if(json_type(payload, '_source') = 'VARCHAR', payload ->> '_source', '') AS event_kind, field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type) END AS json_type,
    count(*) AS message_count, min(received_at) AS first_seen, max(received_at) AS last_seen,
    field.key IN (
        '_source', 'transaction_id', 'user_id', 'user_uuid', 'amount', 'currency', 'transaction_type',
        'promo_code_id', 'status', 'created_at', 'original_transaction_id', 'reason', 'cancelled_at',
        'refund_amount', 'update_id', 'timestamp', 'rate_tgrk_punk', 'rate_tgrk_rub'
    ) AS is_declared
FROM messages, json_each(payload) AS field GROUP BY ALL
