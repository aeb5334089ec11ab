WITH daily AS {{mart_revenue_daily}}
SELECT today.date, today.revenue_tgrk,
    sum(past.revenue_tgrk) FILTER (today.date - past.date < 7) AS trailing_week_tgrk,
    sum(past.revenue_tgrk) FILTER (past.date >= date_trunc('month', today.date)) AS month_to_date_tgrk,
    sum(past.revenue_tgrk) FILTER (today.date - past.date = 7) AS week_before_tgrk
FROM daily AS today JOIN daily AS past ON past.date <= today.date GROUP BY ALL
