-- Every readable cancellation time in the files and on the topic, with its form and its UTC instant.
WITH texts AS (
    SELECT DISTINCT CASE WHEN json_valid(doc) THEN doc ->> 'cancelled_at' END AS raw_text
    FROM (SELECT line_text AS doc FROM cancellation_files UNION ALL SELECT payload FROM topic_messages)
), shaped AS (
    SELECT raw_text, CASE regexp_replace(regexp_replace(raw_text, '\d', '0', 'g'), ' [A-Za-z]{3} ', ' Mon ')
        WHEN '0000-00-00 00:00:00' THEN 'plain'
        WHEN '0000-00-00T00:00:00' THEN 'iso'
        WHEN '0000-00-00T00:00:00+00:00' THEN 'offset'
        WHEN '0000-00-00T00:00:00-00:00' THEN 'offset'
        WHEN '0000 Mon 00 00:00' THEN 'month_name'
        WHEN '00/00/0000 00:00:00' THEN 'day_first' END AS time_form
    FROM texts
)
SELECT raw_text, time_form, CASE time_form
    WHEN 'plain' THEN try_strptime(raw_text, '%Y-%m-%d %H:%M:%S')
    WHEN 'iso' THEN try_strptime(raw_text, '%Y-%m-%dT%H:%M:%S')
    WHEN 'offset' THEN timezone('UTC', try_strptime(raw_text, '%Y-%m-%dT%H:%M:%S%z'))
    WHEN 'month_name' THEN try_strptime(raw_text, '%Y %b %d %H:%M')
    WHEN 'day_first' THEN try_strptime(raw_text, '%d/%m/%Y %H:%M:%S') END AS instant
FROM shaped WHERE instant IS NOT NULL
