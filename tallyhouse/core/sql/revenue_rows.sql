SELECT *, amount::BIGINT AS signed_amount FROM {{purchase_rows}}
UNION ALL
SELECT *, -amount::BIGINT FROM {{clean_rows}} WHERE (transaction_type, status) = ('refund', 'completed')
