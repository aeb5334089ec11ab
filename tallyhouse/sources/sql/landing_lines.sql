-- Every line of every landing file: the feed and batch that its path names, and whether it is broken.
WITH lines AS (
    SELECT 'transaction_files' AS source_table, * FROM transaction_files
    UNION ALL SELECT 'cancellation_files', * FROM cancellation_files
    UNION ALL SELECT 'rate_files', * FROM rate_files
    UNION ALL SELECT 'reference_files', * FROM reference_files
), timed AS (
    SELECT *,
        try_strptime(rpad(regexp_replace(file_path, '\D', '', 'g'), 12, '0'), '%Y%m%d%H%M') AS path_time,
        trim(line_text, ' ' || chr(9)) = '' AS is_blank,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS doc
    FROM lines
), placed AS (
    SELECT *, CASE (source_table, file_path)
            WHEN ('transaction_files', strftime(path_time, 'day=%Y-%m-%d/slot=%H-%M/transactions.jsonl'))
                THEN 'transactions'
            WHEN ('cancellation_files', strftime(path_time, 'cancellations/day=%Y-%m-%d/cancellations.jsonl'))
                THEN 'cancellations'
            WHEN ('rate_files', strftime(path_time, 'exchange_rates/day=%Y-%m-%d/rates.jsonl')) THEN 'exchange_rates'
            WHEN ('reference_files', 'reference/users.jsonl') THEN 'users'
            WHEN ('reference_files', 'reference/test_users.jsonl') THEN 'test_users'
            WHEN ('reference_files', 'reference/promo_codes.jsonl') THEN 'promo_codes' END AS feed,
        left(strftime(path_time, '%Y-%m-%d_%H-%M'), if(feed = 'transactions', 16, 10)) AS batch
    FROM timed
), faulty AS (
    SELECT DISTINCT source_table, line_id, true AS has_fault
    FROM (SELECT *, doc ->> field AS text FROM placed JOIN {{typed_fields}} USING (feed))
    WHERE NOT regexp_full_match(text, shape)
        OR try_cast(text AS DOUBLE) NOT BETWEEN lowest AND highest
        OR (field = 'expiry_date' AND try_cast(text AS DATE) IS NULL)
)
SELECT placed.*, NOT is_blank AND (doc IS NULL OR has_fault IS NOT NULL) AS is_broken
FROM placed LEFT JOIN faulty USING (source_table, line_id)
