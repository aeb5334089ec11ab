FROM {{rejected_messages}}
UNION ALL
SELECT file_path, 'unreadable_time', doc, 'batch_s3', TIMESTAMP '2026-06-01'
FROM {{sound_lines}} ANTI JOIN {{readable_times}} ON raw_text = (doc ->> 'cancelled_at')
WHERE feed = 'cancellations'
UNION ALL
SELECT file_path, 'broken_line', line_text, 'batch_s3', TIMESTAMP '2026-06-01'
FROM {{landing_lines}} WHERE feed IS NOT NULL AND is_broken
