SELECT *, (SELECT threshold FROM {{revenue_stats}}) AS threshold FROM {{stream_clean_orders}}
