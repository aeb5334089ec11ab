WITH RECURSIVE marked AS (
    SELECT user_id FROM {{clean_rows}} JOIN cancellations_raw ON transaction_id = original_transaction_id
    WHERE reason = 'fraud'
), links (pass, user_id, promo_code_id, mark, code_score, user_score) AS (
    SELECT 0, *, NULL::DOUBLE, mark FROM (
        SELECT DISTINCT user_id, promo_code_id, (user_id IN (FROM marked))::DOUBLE AS mark
        FROM {{clean_rows}} WHERE promo_code_id IS NOT NULL
    )
    UNION ALL
    SELECT pass + 1, user_id, promo_code_id, mark, new_score, mark / 2 + avg(new_score) OVER (PARTITION BY user_id) / 2
    FROM (SELECT *, avg(user_score) OVER (PARTITION BY promo_code_id) AS new_score FROM links WHERE pass < 10)
)
SELECT 'user' AS node_kind, user_id AS node_id, count(*) AS link_count, max(user_score) AS risk_score
FROM links WHERE pass = 10 GROUP BY user_id
UNION ALL
SELECT 'promo', promo_code_id, count(*), max(code_score) FROM links WHERE pass = 10 GROUP BY promo_code_id
