SELECT transaction_id, count(*) AS deliveries, count(DISTINCT content) AS contents,
    count(DISTINCT user_id) AS user_count, min(created_at) AS first_created_at, max(created_at) AS last_created_at,
    greatest(count(DISTINCT content) FILTER (is_valid) - 1, 0) AS hidden_contents
FROM (
    SELECT *, (user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status, created_at) AS content,
        _ingest_seq IN (SELECT _ingest_seq FROM {{valid_rows}}) AS is_valid
    FROM {{deliveries}}
) GROUP BY transaction_id HAVING contents > 1
