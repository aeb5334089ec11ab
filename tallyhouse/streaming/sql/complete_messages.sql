SELECT DISTINCT * FROM {{streamed_transactions}}
WHERE amount <> 0 AND '' NOT IN (user_uuid, currency, transaction_type, status)
