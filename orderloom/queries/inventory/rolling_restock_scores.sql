WITH sales AS (
    SELECT product, order_date::DATE AS score_date, qty, unit_price FROM {{dated_orders}}
), windows AS (
    SELECT
        days.product,
        days.score_date,
        count(*) AS order_rows,
        {{exact_sum qty}} AS total_qty,
        {{exact_sum unit_price}} / count(unit_price) AS avg_unit_price
    FROM (SELECT DISTINCT product, score_date FROM sales) AS days
    JOIN sales ON sales.product = days.product
        AND sales.score_date BETWEEN days.score_date - 27 AND days.score_date
    GROUP BY 1, 2
)
SELECT *, CASE WHEN avg_unit_price > 0 THEN total_qty / avg_unit_price END AS restock_score
FROM windows
