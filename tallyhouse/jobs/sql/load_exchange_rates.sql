SELECT * FROM {{rate_file_rows}}
WHERE _batch_date NOT IN (SELECT _batch_date FROM exchange_rates_raw WHERE _source = 'batch_s3')
