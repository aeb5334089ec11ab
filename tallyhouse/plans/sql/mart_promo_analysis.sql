SELECT *, round_even(actual_uses * 100 / nullif(max_uses, 0) * 10, 0) / 10 AS usage_pct,
    expiry_date < DATE '2026-05-25' AS is_expired, actual_uses > max_uses AS is_over_limit
FROM (
    SELECT *, (SELECT count(*) FROM {{promo_use_rows}} WHERE promo_code_id = listed.promo_code_id) AS actual_uses
    FROM {{current_promos}} AS listed
)
