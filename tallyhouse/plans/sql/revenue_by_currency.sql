SELECT totals.*, CASE currency WHEN 'PUNK' THEN rate_punk WHEN 'RUB' THEN rate_rub ELSE 1 END AS rate,
    signed_native / nullif(rate, 0) AS revenue_tgrk
FROM (
    SELECT created_at::DATE AS date, currency, count(*) AS tx_count, sum(signed_amount)::BIGINT AS signed_native
    FROM {{revenue_rows}} GROUP BY ALL
) AS totals JOIN {{daily_closing_rates}} ON date = rate_date
