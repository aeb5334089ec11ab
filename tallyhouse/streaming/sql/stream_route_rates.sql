SELECT update_id, make_timestamp(coalesce("timestamp", 0) * 1000000) AS rate_timestamp,
    coalesce(rate_tgrk_punk, 0) AS rate_tgrk_punk, coalesce(rate_tgrk_rub, 0) AS rate_tgrk_rub,
    rate_timestamp::DATE AS _batch_date, 'stream_kafka' AS _source, received_at AS _loaded_at
FROM {{topic_events}} WHERE event_kind = 'exchange_rate'
