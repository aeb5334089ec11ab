SELECT _ingest_seq, transaction_id,
    CASE WHEN user_id IS NULL THEN 'no_user'
        WHEN '' IN (user_uuid, currency, transaction_type, status) THEN 'empty_text'
        WHEN amount = 0 THEN 'zero_amount'
        WHEN is_test IS NULL THEN 'unknown_user'
        WHEN is_test <> 0 THEN 'test_user'
        WHEN _ingest_seq = kept_seq THEN 'kept'
        ELSE 'superseded' END AS verdict,
    kept_seq
FROM transactions_raw LEFT JOIN {{user_flags}} USING (user_id)
LEFT JOIN (SELECT transaction_id, _ingest_seq AS kept_seq FROM {{clean_rows}}) USING (transaction_id)
