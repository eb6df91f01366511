WITH judged AS (
    SELECT
        * EXCLUDE (copies),
        CASE
            WHEN qty IS NULL THEN 'qty_missing'
            WHEN {{read_number qty}} IS NULL THEN 'qty_unreadable'
            WHEN {{read_number qty}} <= 0 THEN 'qty_not_positive'
            ELSE 'duplicate'
        END AS reason,
        copies
    FROM (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL)
)
SELECT *, CASE WHEN reason = 'duplicate' THEN copies - 1 ELSE copies END AS dropped
FROM judged
WHERE reason <> 'duplicate' OR copies > 1
