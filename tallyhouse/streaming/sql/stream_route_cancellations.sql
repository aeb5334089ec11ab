SELECT * EXCLUDE (message_id) FROM {{streamed_cancellations}}
