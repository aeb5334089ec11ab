WITH attempts AS (SELECT *, (user_id, amount, currency, transaction_type) AS payment FROM {{timed_rows}})
SELECT failure.transaction_id, failure.user_id, failure.created_at, retry.transaction_id AS recovered_by,
    date_sub('second', failure.created_at, retry.created_at) AS seconds_to_recover
FROM (FROM attempts WHERE status = 'failed') AS failure
LEFT JOIN (FROM attempts WHERE status = 'completed') AS retry ON retry.payment = failure.payment
    AND retry.created_at BETWEEN failure.created_at AND failure.created_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY failure.transaction_id ORDER BY retry.created_at, retry.transaction_id) = 1
