FROM {{mart_purchases_hourly clean_rows=stream_clean_upsert}}
