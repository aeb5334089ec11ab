SELECT * FROM {{clean_rows}} WHERE epoch_us(created_at) > 0
