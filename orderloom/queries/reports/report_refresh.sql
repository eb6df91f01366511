WITH combined AS (SELECT * FROM raw_orders UNION ALL BY NAME {{feed_orders}})
SELECT unnest(['first', 'stopped']) AS stage, * FROM {{report_headline}}
UNION ALL
SELECT 'resumed', *
FROM (WITH raw_orders AS (SELECT * FROM combined) SELECT * FROM {{report_headline}})
