SELECT batch AS batch_id, if(bool_or(is_broken), 'failed', 'loaded') AS outcome,
    count(*) FILTER (is_broken) AS broken_lines,
    if(bool_or(is_broken), 0, count(*) FILTER (NOT is_blank)) AS appended_rows
FROM {{landing_lines}}
WHERE feed = 'transactions' AND batch NOT IN (SELECT _batch_id FROM transactions_raw)
GROUP BY batch
