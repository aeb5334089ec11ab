SELECT * EXCLUDE (received_at, payload) FROM {{topic_events}}
