FROM {{mart_revenue_daily clean_rows=clean_rows_from_scratch rate_deliveries=rates_from_scratch}}
