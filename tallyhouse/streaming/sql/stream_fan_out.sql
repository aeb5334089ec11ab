SELECT target_table, event_time::DATE AS date, count(*) AS row_count, sum(amount)::BIGINT AS amount_sum
FROM (
    SELECT 'transactions_raw' AS target_table, created_at AS event_time, amount FROM {{streamed_transactions}}
    UNION ALL SELECT 'cancellations_raw', cancelled_at, refund_amount FROM {{streamed_cancellations}}
    UNION ALL SELECT 'exchange_rates_raw', rate_timestamp, NULL FROM {{stream_route_rates}}
    UNION ALL SELECT 'rejects', _loaded_at, NULL FROM {{rejected_messages}}
) GROUP BY 1, 2
