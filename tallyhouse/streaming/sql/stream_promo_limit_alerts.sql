WITH new_uses AS (
    SELECT DISTINCT ON (promo_code_id, transaction_id) promo_code_id, transaction_id, _loaded_at, message_id
    FROM {{valid_messages}} ANTI JOIN {{promo_use_rows}} USING (promo_code_id, transaction_id)
    WHERE status = 'completed' ORDER BY _loaded_at, message_id
), numbered AS (
    SELECT promo_code_id, max_uses, actual_uses AS stored_uses, transaction_id, _loaded_at AS alerted_at,
        actual_uses + count(*) OVER (PARTITION BY promo_code_id) AS total_uses,
        actual_uses + row_number() OVER (PARTITION BY promo_code_id ORDER BY _loaded_at, message_id) AS use_number
    FROM new_uses JOIN {{mart_promo_analysis}} USING (promo_code_id)
)
SELECT DISTINCT ON (promo_code_id) * EXCLUDE (use_number) FROM numbered WHERE use_number > max_uses ORDER BY use_number
