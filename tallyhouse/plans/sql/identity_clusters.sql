WITH RECURSIVE pairs AS (
    SELECT user_id, lower(user_uuid) AS uuid FROM transactions_raw WHERE user_id IS NOT NULL
    UNION SELECT user_id, lower(user_uuid) FROM users
), links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM pairs AS a JOIN pairs AS b USING (uuid) WHERE uuid <> ''
), reachable (origin, user_id) AS (
    SELECT user_id, user_id FROM pairs
    UNION SELECT origin, there FROM reachable JOIN links ON here = user_id WHERE origin < there
)
SELECT user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    bool_or(user_id IN (SELECT user_id FROM users WHERE is_test_user <> 0))
        OVER (PARTITION BY cluster_id) AS has_test_user
FROM (SELECT user_id, min(origin) AS cluster_id FROM reachable GROUP BY user_id)
