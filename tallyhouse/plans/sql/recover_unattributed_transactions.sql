WITH attributed AS (
    SELECT _ingest_seq, transaction_id, raw.user_id, count(DISTINCT users.user_id) AS candidate_users,
        if(candidate_users = 1, min(users.user_id), NULL) AS recovered_user_id
    FROM (FROM transactions_raw ANTI JOIN users USING (user_id)) AS raw
    LEFT JOIN users ON lower(raw.user_uuid) = lower(nullif(users.user_uuid, ''))
    GROUP BY 1, 2, 3
)
SELECT attributed.*, is_test AS is_test_user
FROM attributed LEFT JOIN {{user_flags}} AS flags ON flags.user_id = recovered_user_id
