WITH counts AS (
    SELECT
        (SELECT count(*) FROM raw_orders) AS raw_rows,
        (SELECT count(*) FROM raw_orders)
            - (SELECT count(*) FROM {{drop_duplicate_rows}}) AS duplicates_removed,
        (SELECT count(*) FROM {{drop_duplicate_rows}}) - count(*) AS qty_rows_removed,
        count(DISTINCT [raw_product]) AS products_before,
        count(DISTINCT [product]) AS products_after,
        count(*) FILTER (raw_region = 'UNKNOWN') AS unknown_regions,
        count(*) FILTER (given_price IS NULL) AS missing_prices,
        count(*) FILTER (read_discount > 100) AS impossible_discounts,
        count(*) FILTER (is_fraud) AS fraud_rows,
        count(*) AS final_rows
    FROM {{cleaned_history}}
)
SELECT metric, value FROM counts UNPIVOT (value FOR metric IN (COLUMNS(*)))
