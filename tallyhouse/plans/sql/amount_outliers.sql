WITH quartiles AS (
    SELECT currency, transaction_type, list_sort(list(abs(amount::BIGINT))) AS sizes,
        sizes[(count(*) + 3) // 4] AS lower_quartile, sizes[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM {{clean_rows}} GROUP BY 1, 2
)
SELECT transaction_id, user_id, currency, transaction_type, amount, lower_quartile, upper_quartile
FROM {{clean_rows}} JOIN quartiles USING (currency, transaction_type)
WHERE abs(amount::BIGINT) > upper_quartile + 3 * (upper_quartile - lower_quartile)
