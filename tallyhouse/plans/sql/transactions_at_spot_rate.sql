SELECT transaction_id, created_at, currency, amount,
    if(currency IN ('PUNK', 'RUB'), updates.rate_timestamp, NULL) AS rate_timestamp,
    CASE currency WHEN 'PUNK' THEN rate_tgrk_punk WHEN 'RUB' THEN rate_tgrk_rub ELSE 1 END AS rate,
    amount / nullif(rate, 0) AS amount_tgrk
FROM {{clean_rows}} ASOF LEFT JOIN {{rate_updates}} AS updates ON created_at >= updates.rate_timestamp
