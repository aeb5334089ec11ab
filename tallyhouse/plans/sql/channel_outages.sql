WITH slots AS (
    SELECT silent_channel, time_bucket(INTERVAL 10 MINUTES, created_at) AS slot, count(*) AS delivered,
        bool_or(_source = silent_channel) AS was_heard
    FROM (SELECT *, unnest(['batch_s3', 'stream_kafka']) AS silent_channel FROM {{deliveries}})
    WHERE epoch_us(created_at) > 0 AND _source IN ('batch_s3', 'stream_kafka') GROUP BY ALL
)
SELECT silent_channel, min(slot) AS silent_from, max(slot) + INTERVAL 10 MINUTES AS silent_until,
    sum(delivered)::BIGINT AS missed_rows
FROM (SELECT *, count(*) FILTER (was_heard) OVER (PARTITION BY silent_channel ORDER BY slot) AS run FROM slots)
WHERE NOT was_heard GROUP BY silent_channel, run
