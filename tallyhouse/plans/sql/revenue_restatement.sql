WITH valid AS {{valid_rows}}, states AS (
    SELECT *, false AS is_final FROM valid AS shown
    WHERE _loaded_at < created_at::DATE + INTERVAL 25 HOURS AND NOT EXISTS (
        FROM valid AS later
        WHERE later.transaction_id = shown.transaction_id
            AND later._loaded_at < shown.created_at::DATE + INTERVAL 25 HOURS
            AND (later._loaded_at, later._ingest_seq) > (shown._loaded_at, shown._ingest_seq)
    )
    UNION ALL SELECT *, true FROM {{clean_rows}}
)
SELECT created_at::DATE AS date, currency,
    count(*) FILTER (NOT is_final) AS first_count, sum(if(is_final, 0, signed))::BIGINT AS first_native,
    count(*) FILTER (is_final) AS final_count, sum(if(is_final, signed, 0))::BIGINT AS final_native,
    final_native - first_native AS change_native
FROM (SELECT *, if(transaction_type = 'refund', -amount::BIGINT, amount) AS signed FROM states)
WHERE status = 'completed' AND (transaction_type = 'refund' OR transaction_type = 'purchase' AND amount > 0)
GROUP BY 1, 2
