SELECT transaction_id, user_id, created_at,
    count(*) OVER recent AS recent_count, count(*) FILTER (status = 'failed') OVER recent AS recent_failed
FROM {{timed_rows}}
WINDOW recent AS (PARTITION BY user_id ORDER BY created_at RANGE INTERVAL 600 SECONDS PRECEDING)
QUALIFY recent_count >= 5
