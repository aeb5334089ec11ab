FROM {{mart_revenue_daily clean_rows=stream_clean_upsert rate_deliveries=rates_after_stream}}
