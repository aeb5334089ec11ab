-- The rows of all sound rate files, loaded or not.
SELECT (doc ->> 'update_id')::BIGINT AS update_id,
    make_timestamp(coalesce(doc ->> 'timestamp', '0')::BIGINT * 1000000) AS rate_timestamp,
    coalesce(doc ->> 'rate_tgrk_punk', '0')::DOUBLE AS rate_tgrk_punk,
    coalesce(doc ->> 'rate_tgrk_rub', '0')::DOUBLE AS rate_tgrk_rub,
    batch::DATE AS _batch_date, 'batch_s3' AS _source, TIMESTAMP '2026-06-01' AS _loaded_at
FROM {{sound_lines}} WHERE feed = 'exchange_rates'
