SELECT rate_date, rate_timestamp, rate_tgrk_punk AS rate_punk, rate_tgrk_rub AS rate_rub,
    (rate_date - rate_timestamp::DATE)::INT AS age_days
FROM (SELECT DISTINCT created_at::DATE AS rate_date FROM {{clean_rows}})
ASOF LEFT JOIN {{rate_updates}} ON (rate_date + 1)::TIMESTAMP > rate_timestamp
