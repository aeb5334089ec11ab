FROM {{rate_deliveries}} UNION ALL BY NAME FROM {{stream_route_rates}}
