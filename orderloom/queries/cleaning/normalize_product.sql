SELECT *, count(*) OVER (PARTITION BY product) AS spellings
FROM (
    SELECT raw_product, {{title_case raw_product}} AS product, raw_rows
    FROM (SELECT product AS raw_product, count(*) AS raw_rows FROM raw_orders GROUP BY product)
    WHERE raw_product IS NOT NULL
)
