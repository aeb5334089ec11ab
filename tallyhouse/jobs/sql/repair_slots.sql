WITH repaired AS (
    SELECT batch_id FROM {{slot_load_audit}}
    WHERE load_state = 'mismatch'
        AND batch_id NOT IN (SELECT batch FROM {{landing_lines}} WHERE feed = 'transactions' AND is_broken)
), raw AS (
    FROM {{deliveries}} WHERE NOT (_source = 'batch_s3' AND _batch_id IN (FROM repaired))
    UNION ALL BY NAME
    SELECT *, _batch_id AS new_batch FROM {{transaction_file_rows}} WHERE _batch_id IN (FROM repaired)
), clean AS (
    SELECT * EXCLUDE (_ingest_seq, _batch_id, new_batch) FROM raw
    WHERE amount <> 0 AND '' NOT IN (user_uuid, currency, transaction_type, status)
        AND user_id IN (SELECT user_id FROM {{user_flags}} WHERE is_test = 0)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY _loaded_at DESC, new_batch DESC NULLS LAST, _ingest_seq DESC, user_id DESC, user_uuid DESC,
            amount DESC, currency DESC, transaction_type DESC, promo_code_id DESC NULLS LAST, status DESC,
            created_at DESC
    ) = 1
)
FROM (SELECT transaction_id, count(*) AS raw_rows FROM raw GROUP BY ALL) LEFT JOIN clean USING (transaction_id)
