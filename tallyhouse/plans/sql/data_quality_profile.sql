SELECT created_at::DATE AS date, _source, count(*) AS row_count,
    count(*) FILTER (user_id IS NULL) AS no_user,
    count(user_id) FILTER (is_test IS NULL) AS unknown_user,
    count(*) FILTER (is_test <> 0) AS test_user,
    count(*) FILTER ('' IN (user_uuid, currency, transaction_type, status)) AS empty_text,
    count(*) FILTER (currency NOT IN ('', 'TGRK', 'PUNK', 'RUB')) AS odd_currency,
    count(*) FILTER (amount = 0) AS zero_amount,
    count(*) FILTER (amount < 0) AS negative_amount,
    count(*) FILTER (copies > 1) AS repeated_id,
    count(promo_code_id) FILTER (code IS NULL) AS unknown_promo,
    count(*) FILTER (created_at::DATE > expiry_date) AS expired_promo
FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id, _source) AS copies FROM {{deliveries}})
LEFT JOIN {{user_flags}} USING (user_id) LEFT JOIN {{current_promos}} USING (promo_code_id)
GROUP BY 1, 2
