SELECT iso_weekday::INT AS iso_weekday, hour_of_day::INT AS hour_of_day,
    count(created_at) - count(user_id) AS guest_rows, count(user_id) - count(is_test) AS unknown_rows,
    count(*) FILTER (is_test = 0) AS real_rows, count(*) FILTER (is_test <> 0) AS test_rows,
    test_rows / nullif(count(created_at), 0) AS test_share
FROM (SELECT range // 24 + 1 AS iso_weekday, range % 24 AS hour_of_day FROM range(168))
LEFT JOIN (FROM {{deliveries}} LEFT JOIN {{user_flags}} USING (user_id) WHERE epoch_us(created_at) > 0)
    ON isodow(created_at) = iso_weekday AND hour(created_at) = hour_of_day
GROUP BY 1, 2
