WITH due AS (
    SELECT strftime(range, '%Y-%m-%d_%H-%M') AS batch_id
    FROM range(TIMESTAMP '2026-04-27', TIMESTAMP '2026-06-01', INTERVAL 10 MINUTES)
), waiting AS (
    SELECT batch AS batch_id, count(*) FILTER (NOT is_blank) AS file_lines
    FROM {{landing_lines}} WHERE feed = 'transactions' GROUP BY ALL
), loaded AS (
    SELECT _batch_id AS batch_id, _loaded_at FROM transactions_raw WHERE _source = 'batch_s3'
)
SELECT batch_id, file_lines, count(_loaded_at) AS loaded_rows, count(DISTINCT _loaded_at) AS load_runs,
    CASE WHEN loaded_rows = 0 THEN if(file_lines IS NULL, 'missing', 'pending')
        WHEN loaded_rows <> file_lines THEN 'mismatch' ELSE 'loaded' END AS load_state
FROM due FULL JOIN waiting USING (batch_id) FULL JOIN loaded USING (batch_id) GROUP BY 1, 2
