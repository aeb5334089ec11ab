SELECT date, count(*) FILTER (date = first_day) AS new_users, count(*) FILTER (date > first_day) AS returning_users
FROM {{rows_with_first_day}} GROUP BY date
