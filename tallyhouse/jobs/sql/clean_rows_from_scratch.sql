-- The clean table that files and topic alone give, judged by the users of the directory file.
SELECT * FROM (FROM {{transaction_file_rows}} UNION ALL BY NAME FROM {{streamed_transactions}})
WHERE amount <> 0 AND '' NOT IN (user_uuid, currency, transaction_type, status)
    AND user_id::VARCHAR IN (SELECT row_key FROM {{load_reference_tables}} WHERE is_test_user = 0)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _loaded_at DESC, message_id DESC NULLS FIRST, _batch_id DESC, user_id DESC, user_uuid DESC, amount DESC,
        currency DESC, transaction_type DESC, promo_code_id DESC NULLS LAST, status DESC, created_at DESC
) = 1
