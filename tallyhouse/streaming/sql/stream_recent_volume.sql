SELECT window_start, currency, window_start + INTERVAL 15 MINUTES AS window_end, count(*) AS tx_count,
    count(*) FILTER (status = 'failed') AS failed_count, sum(amount)::BIGINT AS total_amount
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, _loaded_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT DISTINCT * FROM {{streamed_transactions}})
) GROUP BY 1, 2
