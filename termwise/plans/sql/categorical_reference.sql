WITH train AS (
    SELECT * FROM feature_table WHERE persisted_next_term IS NOT NULL AND term_order <= 18
),
long AS (
    SELECT 'program' AS feature, program AS category FROM train WHERE program IS NOT NULL
    UNION ALL
    SELECT 'entry_type', entry_type FROM train WHERE entry_type IS NOT NULL
)
SELECT feature, category, COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY feature) AS proportion
FROM long GROUP BY feature, category
