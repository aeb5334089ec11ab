-- The raw cancellations with their times as plain UTC.
SELECT * REPLACE (timezone('UTC', cancelled_at) AS cancelled_at, timezone('UTC', _loaded_at) AS _loaded_at)
FROM cancellations_raw
