WITH later_raw AS MATERIALIZED {{deliveries_after_both}},
later_rates AS MATERIALIZED (FROM {{rates_after_stream}} UNION ALL BY NAME FROM {{load_exchange_rates}}),
later_cancellations AS MATERIALIZED (
    FROM {{cancellation_deliveries}}
    UNION ALL BY NAME FROM {{stream_route_cancellations}}
    UNION ALL BY NAME FROM {{load_cancellations}}
), later_clean AS MATERIALIZED (
    FROM later_raw
    WHERE amount <> 0 AND '' NOT IN (user_uuid, currency, transaction_type, status)
        AND user_id IN (SELECT user_id FROM {{user_flags}} WHERE is_test = 0)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY _loaded_at DESC, arrival DESC, _ingest_seq DESC, message_id DESC, _batch_id DESC, user_id DESC,
            user_uuid DESC, amount DESC, currency DESC, transaction_type DESC, promo_code_id DESC NULLS LAST,
            status DESC, created_at DESC
    ) = 1
)
SELECT object_name, earlier.row_count AS rows_before, later.row_count AS rows_after, later.total::BIGINT AS total_after
FROM {{object_totals}} AS earlier
JOIN {{object_totals deliveries=later_raw clean_rows=later_clean rate_deliveries=later_rates cancellation_deliveries=later_cancellations}} AS later
    USING (object_name)
