WITH raw_batches AS (
    SELECT received_at::DATE AS batch, * EXCLUDE (feed_id, received_at) FROM order_feed
), typed_batches AS {{parsed_batches}},
sizes AS (
    SELECT received_at::DATE AS batch, count(DISTINCT feed_id) AS messages FROM order_feed GROUP BY 1
), judged AS (
    SELECT
        batch AS batch_date,
        messages,
        count(qty) AS clean_rows,
        count(qty) FILTER (coalesce(unit_price, 0) <= 0) AS bad_prices,
        {{money_sum revenue}} AS revenue
    FROM sizes LEFT JOIN {{cleaned_batches}} USING (batch)
    GROUP BY batch, messages
)
SELECT
    * EXCLUDE (revenue),
    bad_prices = 0 AS published,
    CASE WHEN bad_prices = 0 THEN clean_rows ELSE 0 END AS published_rows,
    CASE WHEN bad_prices = 0 THEN revenue ELSE 0 END AS published_revenue
FROM judged
