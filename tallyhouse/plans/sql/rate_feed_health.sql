SELECT rate_timestamp, rate_tgrk_punk AS rate_punk, rate_tgrk_rub AS rate_rub, deliveries, versions,
    lead(rate_timestamp) OVER in_time AS valid_to,
    rate_tgrk_punk / nullif(lag(rate_tgrk_punk) OVER in_time, 0) AS punk_ratio,
    rate_tgrk_rub / nullif(lag(rate_tgrk_rub) OVER in_time, 0) AS rub_ratio,
    (rate_timestamp > lag(rate_timestamp) OVER in_time + INTERVAL 24 HOURS) IS TRUE AS after_gap,
    rate_tgrk_punk <= 0 OR rate_tgrk_rub <= 0 AS has_bad_rate
FROM {{rate_updates}} JOIN (
    SELECT rate_timestamp, count(*) AS deliveries, count(DISTINCT (rate_tgrk_punk, rate_tgrk_rub)) AS versions
    FROM {{rate_deliveries}} GROUP BY ALL
) USING (rate_timestamp)
WINDOW in_time AS (ORDER BY rate_timestamp)
