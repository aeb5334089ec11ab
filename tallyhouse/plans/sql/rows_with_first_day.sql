SELECT user_id, created_at::DATE AS date, first_day
FROM {{clean_rows}}
JOIN (SELECT user_id, min(created_at::DATE) AS first_day FROM {{clean_rows}} GROUP BY user_id) USING (user_id)
