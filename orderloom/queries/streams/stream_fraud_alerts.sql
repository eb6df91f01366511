SELECT order_id, product, region, revenue, order_date, threshold
FROM {{judged_arrivals}}
WHERE revenue > threshold
