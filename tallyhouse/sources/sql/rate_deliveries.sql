-- The raw rates with their times as plain UTC.
SELECT * REPLACE (timezone('UTC', rate_timestamp) AS rate_timestamp, timezone('UTC', _loaded_at) AS _loaded_at)
FROM exchange_rates_raw
