WITH found AS (
    SELECT
        map(list(fact), list(winner)) AS won,
        max(value) FILTER (fact = 'top_region_share')::BIGINT AS percent
    FROM {{insight_facts}}
), lists AS (
    SELECT 'insight' AS kind, [
        won['top_product'] || ' generated the highest revenue.',
        won['top_region_share'] || ' region contributed ' || percent || '% of total sales.',
        coalesce(
            'Most fraud occurred in ' || won['fraud_hotspot'] || ' region.',
            'No fraudulent transactions were detected.'
        ),
        'Peak shopping hour was ' || won['peak_hour'] || '.',
        won['best_month'] || ' recorded the highest monthly revenue.'
    ] AS messages
    FROM found
    UNION ALL
    SELECT 'recommendation', [
        coalesce(
            'Investigate fraudulent transactions in ' || won['fraud_hotspot'] || '.',
            'Continue regular fraud audit schedules.'
        ),
        'Boost marketing for ' || won['weakest_product'] || '.',
        'Increase inventory for ' || won['top_product'] || '.',
        'Reduce discounts on ' || regexp_replace(won['most_discounted_product'], 's$', '') || 's.',
        'Run promotions in ' || won['weakest_region'] || '.'
    ]
    FROM found
)
SELECT kind, generate_subscripts(messages, 1)::INTEGER AS position, unnest(messages) AS message
FROM lists
