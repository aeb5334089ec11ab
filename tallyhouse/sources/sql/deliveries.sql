-- The raw transactions with their times as plain UTC.
SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', _loaded_at) AS _loaded_at)
FROM transactions_raw
