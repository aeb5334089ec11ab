SELECT * FROM {{transaction_file_rows}} WHERE _batch_id NOT IN (SELECT _batch_id FROM transactions_raw)
