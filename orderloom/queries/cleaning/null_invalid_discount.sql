SELECT * REPLACE (CASE WHEN discount <= 100 THEN discount END AS discount)
FROM (SELECT * REPLACE ({{read_number discount}} AS discount) FROM raw_orders)
