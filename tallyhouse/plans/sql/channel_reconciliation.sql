WITH transactions AS (
    SELECT transaction_id, user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status, created_at,
        count(*) - count(DISTINCT _source) AS extra,
        min(_loaded_at) FILTER (_source = 'batch_s3') AS by_file,
        min(_loaded_at) FILTER (_source = 'stream_kafka') AS by_stream
    FROM {{deliveries}} WHERE _source IN ('batch_s3', 'stream_kafka') GROUP BY ALL
)
SELECT created_at::DATE AS date, count(by_file - by_stream) AS in_both, count(by_file) - in_both AS file_only,
    count(by_stream) - in_both AS stream_only, sum(extra)::BIGINT AS extra_copies,
    avg(epoch(by_file - by_stream)) AS mean_lead_seconds
FROM transactions GROUP BY 1
