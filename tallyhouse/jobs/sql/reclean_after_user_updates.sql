WITH later AS (
    SELECT DISTINCT ON (transaction_id) * FROM {{complete_rows}}
    WHERE user_id IN (SELECT user_id FROM {{merge_user_updates}} WHERE is_test_user = 0)
    ORDER BY _loaded_at DESC, _ingest_seq DESC
)
SELECT transaction_id,
    CASE WHEN earlier._ingest_seq IS NULL THEN 'insert' WHEN later._ingest_seq IS NULL THEN 'delete'
        ELSE 'update' END AS change_kind,
    earlier._ingest_seq AS old_ingest_seq, earlier.user_id AS old_user_id, earlier.amount AS old_amount,
    later._ingest_seq AS new_ingest_seq, later.user_id AS new_user_id, later.amount AS new_amount
FROM {{clean_rows}} AS earlier FULL JOIN later USING (transaction_id)
WHERE earlier._ingest_seq IS DISTINCT FROM later._ingest_seq
