SELECT arg_min(message_id, place) AS first_message_id, user_id, min(_loaded_at) AS started_at,
    max(_loaded_at) AS ended_at, count(*) AS failures, max(place) = max(messages) AS is_open
FROM (
    SELECT *, row_number() OVER arrival AS place, count(*) OVER (PARTITION BY user_id) AS messages,
        count(*) FILTER (status <> 'failed') OVER arrival AS successes_so_far
    FROM {{valid_messages}} WINDOW arrival AS (PARTITION BY user_id ORDER BY _loaded_at, message_id)
) WHERE status = 'failed' GROUP BY user_id, successes_so_far HAVING failures >= 3
