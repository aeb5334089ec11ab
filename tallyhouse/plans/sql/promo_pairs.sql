WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY promo_code_id) AS size
    FROM (SELECT DISTINCT promo_code_id, user_id FROM {{promo_use_rows}})
)
SELECT a.promo_code_id AS promo_a, b.promo_code_id AS promo_b, count(*) AS shared_users,
    a.size AS users_a, b.size AS users_b, shared_users / (a.size + b.size - shared_users) AS overlap_share
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.promo_code_id < b.promo_code_id
GROUP BY 1, 2, 4, 5 HAVING shared_users >= 3
