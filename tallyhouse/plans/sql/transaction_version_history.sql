WITH marked AS (
    SELECT *, (user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status, created_at) AS content,
        content IS DISTINCT FROM lag(content)
            OVER (PARTITION BY transaction_id ORDER BY _loaded_at, _ingest_seq) AS is_new
    FROM {{valid_rows}}
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY transaction_id ORDER BY _loaded_at, _ingest_seq) AS version_no
    FROM marked
), versions AS (
    SELECT transaction_id, version_no, user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status,
        created_at, count(*) AS deliveries, min(_loaded_at) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY version_no) AS valid_to FROM versions
