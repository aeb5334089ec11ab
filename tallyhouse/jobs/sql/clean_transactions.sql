SELECT * EXCLUDE (_ingest_seq, _batch_id) FROM {{clean_rows}}
