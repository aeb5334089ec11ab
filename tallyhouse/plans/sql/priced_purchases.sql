SELECT bought.*, amount / nullif(rate, 0) AS amount_tgrk
FROM {{purchase_rows}} AS bought
JOIN {{revenue_by_currency}} AS priced ON date = created_at::DATE AND priced.currency = bought.currency
