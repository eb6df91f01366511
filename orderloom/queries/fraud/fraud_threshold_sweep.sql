WITH labelled AS {{labelled_orders}},
levels AS (
    SELECT multiplier, mean + multiplier * deviation AS threshold
    FROM (
        SELECT
            unnest([1, 2, 3, 4, 5]) AS multiplier,
            avg(revenue) AS mean,
            stddev_samp(revenue) AS deviation
        FROM labelled
    )
), outcomes AS (
    SELECT
        multiplier,
        threshold,
        count(*) FILTER (revenue > threshold) AS flagged,
        count(*) FILTER (revenue > threshold AND label) AS true_alerts,
        count(*) FILTER (revenue > threshold AND NOT label) AS false_alerts,
        count(*) FILTER (label) - true_alerts AS missed
    FROM levels
    LEFT JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS multiplier, * FROM labelled) USING (multiplier)
    GROUP BY multiplier, threshold
)
SELECT
    *,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / nullif(true_alerts + missed, 0) AS alert_recall
FROM outcomes
