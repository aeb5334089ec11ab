SELECT *, sum(new_users) OVER (ORDER BY date)::BIGINT AS users_to_date
FROM (
    SELECT date, count(DISTINCT user_id) FILTER (date = first_day) AS new_users,
        count(DISTINCT user_id) FILTER (date > first_day) AS returning_users
    FROM {{rows_with_first_day}} GROUP BY date
)
