SELECT * FROM {{clean_rows}} WHERE (transaction_type, status) = ('purchase', 'completed') AND amount > 0
