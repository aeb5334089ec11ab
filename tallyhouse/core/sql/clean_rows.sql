SELECT * FROM {{valid_rows}}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at DESC, _ingest_seq DESC) = 1
