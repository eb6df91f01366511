WITH combined AS (SELECT * FROM raw_orders UNION ALL BY NAME {{feed_orders}})
SELECT * FROM (WITH raw_orders AS (SELECT * FROM combined) SELECT * FROM {{product_summary}})
