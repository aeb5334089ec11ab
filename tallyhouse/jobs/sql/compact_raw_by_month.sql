SELECT table_name, if(table_name = 'exchange_rates_raw', 0, strftime(event_time, '%Y%m')::INT) AS yyyymm,
    count(*) AS row_count, min(event_time) AS first_time, max(event_time) AS last_time,
    sum(amount)::BIGINT AS amount_sum
FROM (
    SELECT 'transactions_raw' AS table_name, created_at AS event_time, amount FROM {{deliveries}}
    UNION ALL SELECT 'cancellations_raw', cancelled_at, refund_amount FROM {{cancellation_deliveries}}
    UNION ALL SELECT 'exchange_rates_raw', rate_timestamp, NULL FROM {{rate_deliveries}}
) GROUP BY 1, 2
