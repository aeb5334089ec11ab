SELECT * FROM {{rate_deliveries}}
QUALIFY row_number() OVER (
    PARTITION BY rate_timestamp ORDER BY update_id DESC NULLS LAST, rate_tgrk_punk DESC, rate_tgrk_rub DESC
) = 1
