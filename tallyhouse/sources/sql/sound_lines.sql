-- The lines that hold a row, in files that fit a layout and have no broken line.
SELECT feed, batch, file_path, doc FROM {{landing_lines}}
WHERE feed IS NOT NULL AND NOT is_blank
QUALIFY NOT bool_or(is_broken) OVER (PARTITION BY feed, batch)
