SELECT date, sum(tx_count)::BIGINT AS tx_count, round_even(sum(revenue_tgrk) * 100, 0) / 100 AS revenue_tgrk
FROM {{revenue_by_currency}} GROUP BY date
