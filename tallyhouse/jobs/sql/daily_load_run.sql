WITH lines AS {{landing_lines}}, files AS (
    SELECT feed, batch::DATE AS batch_date, bool_or(is_broken) AS has_broken, count(*) FILTER (NOT is_blank) AS filled
    FROM lines WHERE feed IN ('cancellations', 'exchange_rates') GROUP BY ALL
), stored (feed, batch_date, channel, is_new) AS (
    SELECT 'cancellations', _batch_date, _source, false FROM cancellations_raw
    UNION ALL SELECT 'exchange_rates', _batch_date, _source, false FROM exchange_rates_raw
    UNION ALL SELECT 'cancellations', _batch_date, _source, true FROM {{load_cancellations}}
    UNION ALL SELECT 'exchange_rates', _batch_date, _source, true FROM {{load_exchange_rates}}
), days AS (
    SELECT range::DATE AS batch_date, unnest(['cancellations', 'exchange_rates']) AS feed,
        EXISTS (FROM lines WHERE lines.feed IN ('users', 'test_users', 'promo_codes') AND is_broken) AS is_blocked
    FROM range(TIMESTAMP '2026-04-27', TIMESTAMP '2026-06-01', INTERVAL 1 DAY)
)
SELECT batch_date, feed,
    CASE WHEN is_blocked THEN 'blocked'
        WHEN bool_or(channel = 'batch_s3' AND NOT is_new) THEN 'skipped'
        WHEN has_broken IS NULL THEN 'absent'
        WHEN has_broken THEN 'failed'
        ELSE 'loaded' END AS outcome,
    count(*) FILTER (is_new AND NOT is_blocked) AS appended_rows,
    if(outcome = 'loaded', filled - appended_rows, 0) AS rejected_rows,
    count(*) FILTER (NOT is_new) + appended_rows AS stored_rows
FROM days LEFT JOIN files USING (feed, batch_date) LEFT JOIN stored USING (feed, batch_date)
GROUP BY batch_date, feed, is_blocked, has_broken, filled
