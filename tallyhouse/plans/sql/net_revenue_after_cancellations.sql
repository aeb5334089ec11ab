WITH charged_back AS (
    SELECT created_at::DATE AS date, currency, sum(refund_amount)::BIGINT AS refunds
    FROM {{purchase_rows}} JOIN {{dedup_cancellations}} ON transaction_id = original_transaction_id GROUP BY ALL
)
SELECT date, currency, signed_native, coalesce(refunds, 0) AS cancelled_native,
    signed_native - cancelled_native AS net_native, net_native / nullif(rate, 0) AS net_tgrk
FROM {{revenue_by_currency}} LEFT JOIN charged_back USING (date, currency)
