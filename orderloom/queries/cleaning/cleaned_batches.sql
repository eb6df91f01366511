-- Reads typed_batches; cleans each batch alone and keeps the intermediate values.
WITH kept AS (
    SELECT
        * EXCLUDE (unit_price, discount) REPLACE (
            {{title_case product}} AS product,
            CASE WHEN region = 'UNKNOWN' THEN 'Other' ELSE region END AS region
        ),
        typed_batches.product AS raw_product,
        typed_batches.region AS raw_region,
        unit_price AS given_price,
        discount AS read_discount,
        CASE WHEN discount <= 100 THEN discount END AS given_discount
    FROM typed_batches
    WHERE qty > 0
), sorted AS (
    SELECT
        batch,
        product,
        list_sort(list(given_price) FILTER (given_price IS NOT NULL)) AS prices,
        list_sort(list(given_discount) FILTER (given_discount IS NOT NULL)) AS discounts
    FROM kept
    GROUP BY batch, product
), with_medians AS (
    SELECT *
    FROM kept
    LEFT JOIN (
        SELECT
            batch,
            product,
            {{middle_of_list prices}} AS median_price,
            {{middle_of_list discounts}} AS median_discount
        FROM sorted
    ) USING (batch, product)
), overall AS (
    SELECT batch, {{middle_of_list prices}} AS overall_price
    FROM (
        SELECT batch, list_sort(list(coalesce(given_price, median_price))) AS prices
        FROM with_medians
        WHERE coalesce(given_price, median_price) IS NOT NULL
        GROUP BY batch
    )
), filled AS (
    SELECT
        *,
        coalesce(given_price, median_price, overall_price) AS unit_price,
        coalesce(given_discount, median_discount, 0) AS discount
    FROM with_medians
    LEFT JOIN overall USING (batch)
), priced AS (
    SELECT *, {{nearest_even qty * unit_price * (1 - discount / 100) * 100}} / 100 AS revenue
    FROM filled
), thresholds AS (
    SELECT batch, avg(round(revenue * 100)) / 100 + 3 * stddev_samp(revenue) AS threshold
    FROM priced
    GROUP BY batch
)
SELECT
    *,
    coalesce(revenue > threshold, false) AS is_fraud,
    month(order_date)::INTEGER AS order_month,
    hour(order_date)::INTEGER AS order_hour
FROM priced
JOIN thresholds USING (batch)
