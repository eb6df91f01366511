WITH amounts AS (
    SELECT region, round(revenue * 100) AS cents
    FROM {{clean_orders}}
    WHERE region IS NOT NULL AND revenue IS NOT NULL
), boxes AS (
    SELECT
        region,
        quantile_cont(cents, 0.25) AS q1,
        quantile_cont(cents, 0.5) AS median,
        quantile_cont(cents, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS fence_low,
        q3 + 1.5 * (q3 - q1) AS fence_high
    FROM amounts
    GROUP BY region
), whiskers AS (
    SELECT
        region,
        least(min(cents) FILTER (cents >= fence_low), max(q1)) AS whisker_low,
        greatest(max(cents) FILTER (cents <= fence_high), max(q3)) AS whisker_high
    FROM amounts JOIN boxes USING (region)
    GROUP BY region
)
SELECT
    region,
    count(*) AS order_rows,
    max(COLUMNS('^(q1|median|q3|fence_.*|whisker_.*)$')) / 100,
    count(*) FILTER (cents < whisker_low OR cents > whisker_high) AS outlier_count
FROM amounts JOIN boxes USING (region) JOIN whiskers USING (region)
GROUP BY region
