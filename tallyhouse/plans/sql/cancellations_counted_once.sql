FROM {{mart_cancellations cancellation_deliveries=dedup_cancellations}}
