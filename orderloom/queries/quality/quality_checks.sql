WITH audit AS {{cleaning_audit}},
counts AS (
    SELECT
        count(*) FILTER (unit_price IS NULL) AS price_present,
        count(*) FILTER (unit_price <= 0) AS price_positive,
        count(*) FILTER (discount IS NULL) AS discount_present,
        count(*) FILTER (discount > 100) AS discount_at_most_100,
        count(*) FILTER (region = 'UNKNOWN') AS region_known,
        (SELECT greatest(10 - value, 0) FROM audit WHERE metric = 'duplicates_removed')
            AS min_duplicates,
        (SELECT greatest(10 - value, 0) FROM audit WHERE metric = 'qty_rows_removed') AS min_bad_qty
    FROM {{clean_orders}}
)
SELECT rule, violations, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(*)))
