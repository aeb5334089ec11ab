FROM {{rate_file_rows}} UNION ALL BY NAME FROM {{stream_route_rates}}
