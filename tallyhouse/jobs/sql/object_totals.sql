SELECT 'transactions_raw' AS object_name, count(*) AS row_count, sum(amount) AS total FROM {{deliveries}}
UNION ALL SELECT 'cancellations_raw', count(*), sum(refund_amount) FROM {{cancellation_deliveries}}
UNION ALL SELECT 'exchange_rates_raw', count(*), sum(NULL::INT) FROM {{rate_deliveries}}
UNION ALL SELECT 'transactions_clean', count(*), sum(amount) FROM {{clean_rows}}
UNION ALL SELECT 'mart_hourly_distribution', count(*), sum(total_amount) FROM {{mart_hourly_distribution}}
UNION ALL SELECT 'mart_purchases_hourly', count(*), sum(total_amount) FROM {{mart_purchases_hourly}}
UNION ALL SELECT 'mart_revenue_daily', count(*), sum(tx_count) FROM {{mart_revenue_daily}}
UNION ALL SELECT 'mart_promo_analysis', count(*), sum(actual_uses) FROM {{mart_promo_analysis}}
UNION ALL SELECT 'mart_cancellations', count(*), sum(total_refund) FROM {{mart_cancellations}}
UNION ALL SELECT 'mart_test_vs_real', count(*), sum(total_amount) FROM {{mart_test_vs_real}}
UNION ALL SELECT 'mart_cohort_users', count(*), sum(new_users) FROM {{mart_cohort_users}}
