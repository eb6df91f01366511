WITH raw_batches AS (SELECT * FROM order_feed)
SELECT
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (coalesce(qty, 0) <= 0) AS bad_qty,
    count(*) FILTER (unit_price IS NULL) AS missing_prices,
    count(*) FILTER (unit_price <= 0) AS bad_prices,
    count(*) FILTER (discount > 100) AS impossible_discounts,
    count(*) FILTER (region = 'UNKNOWN') AS unknown_regions,
    count(*) FILTER (received_at > order_date + INTERVAL 24 HOUR) AS late
FROM {{parsed_batches}}
GROUP BY 1
