SELECT DISTINCT ON (promo_code_id) * FROM promo_codes ORDER BY code DESC, max_uses DESC, expiry_date DESC
