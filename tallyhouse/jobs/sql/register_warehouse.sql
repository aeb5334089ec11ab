SELECT 'transactions_raw' AS object_name, 'table' AS object_type, count(*) AS row_count FROM transactions_raw
UNION ALL SELECT 'cancellations_raw', 'table', count(*) FROM cancellations_raw
UNION ALL SELECT 'exchange_rates_raw', 'table', count(*) FROM exchange_rates_raw
UNION ALL SELECT 'users', 'table', count(DISTINCT user_id) FROM users
UNION ALL SELECT 'test_users', 'table', count(DISTINCT test_user_uuid) FROM test_users
UNION ALL SELECT 'promo_codes', 'table', count(DISTINCT promo_code_id) FROM promo_codes
UNION ALL SELECT 'transactions_clean', 'table', count(*) FROM {{clean_rows}}
UNION ALL SELECT 'mart_hourly_distribution', 'view', count(*) FROM {{mart_hourly_distribution}}
UNION ALL SELECT 'mart_purchases_hourly', 'view', count(*) FROM {{mart_purchases_hourly}}
UNION ALL SELECT 'mart_revenue_daily', 'view', count(*) FROM {{mart_revenue_daily}}
UNION ALL SELECT 'mart_promo_analysis', 'view', count(*) FROM {{mart_promo_analysis}}
UNION ALL SELECT 'mart_cancellations', 'view', count(*) FROM {{mart_cancellations}}
UNION ALL SELECT 'mart_test_vs_real', 'view', count(*) FROM {{mart_test_vs_real}}
UNION ALL SELECT 'mart_cohort_users', 'view', count(*) FROM {{mart_cohort_users}}
