SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_tgrk) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT user_id, max(created_at) AS last_purchase_at, count(*) AS purchases,
        round_even(coalesce(sum(amount_tgrk), 0), 0) AS spend_tgrk
    FROM {{priced_purchases}} GROUP BY user_id
)
