SELECT source_table, file_path, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_lines,
    if(feed IS NULL, NULL, count(*) FILTER (is_broken)) AS broken_lines,
    CASE WHEN feed IS NULL THEN 'ignored' WHEN bool_or(is_broken) THEN 'failed' ELSE 'ok' END AS verdict
FROM {{landing_lines}} GROUP BY source_table, file_path, feed
