WITH starts AS (
    SELECT user_id, created_at AS session_start FROM {{timed_rows}}
    WINDOW in_time AS (PARTITION BY user_id ORDER BY created_at)
    QUALIFY (created_at <= lag(created_at) OVER in_time + INTERVAL 1800 SECONDS) IS NOT TRUE
)
SELECT starts.user_id, session_start, max(created_at) AS session_end, count(*) AS tx_count,
    count(*) FILTER (status = 'failed') AS failed_count,
    count(*) FILTER (transaction_id IN (SELECT transaction_id FROM {{purchase_rows}})) AS purchase_count
FROM {{timed_rows}} AS made ASOF JOIN starts ON made.user_id = starts.user_id AND created_at >= session_start
GROUP BY 1, 2
