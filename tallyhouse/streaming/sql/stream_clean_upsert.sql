SELECT * EXCLUDE (message_id, _batch_id) FROM (FROM {{clean_transactions}} UNION ALL BY NAME FROM {{valid_messages}})
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC, message_id DESC NULLS LAST) = 1
