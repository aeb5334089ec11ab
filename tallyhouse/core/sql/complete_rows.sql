SELECT * FROM {{deliveries}} WHERE amount <> 0 AND '' NOT IN (user_uuid, currency, transaction_type, status)
