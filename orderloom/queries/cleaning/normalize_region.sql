SELECT * REPLACE (CASE WHEN region = 'UNKNOWN' THEN 'Other' ELSE region END AS region)
FROM raw_orders
