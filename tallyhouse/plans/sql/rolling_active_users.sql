WITH active AS (SELECT DISTINCT user_id, created_at::DATE AS active_on FROM {{clean_rows}})
SELECT date, count(DISTINCT user_id) FILTER (active_on = date) AS users_1d,
    count(DISTINCT user_id) FILTER (date - active_on < 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT active_on AS date FROM active) JOIN active ON active_on BETWEEN date - 27 AND date
GROUP BY date
