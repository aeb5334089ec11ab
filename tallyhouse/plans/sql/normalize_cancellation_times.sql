SELECT line_id, raw_text, coalesce(time_form, 'unreadable') AS time_form, instant AS cancelled_at
FROM (
    SELECT line_id, doc ->> 'cancelled_at' AS raw_text FROM {{landing_lines}}
    WHERE source_table = 'cancellation_files' AND doc IS NOT NULL
) LEFT JOIN {{readable_times}} USING (raw_text)
