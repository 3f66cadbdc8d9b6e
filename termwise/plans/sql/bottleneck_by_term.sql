SELECT term_number, 'courses_withdrawn' AS metric, AVG(courses_withdrawn) AS mean_value
FROM feature_table WHERE persisted_next_term IS NOT NULL GROUP BY term_number
UNION ALL
SELECT term_number, 'courses_repeated', AVG(courses_repeated)
FROM feature_table WHERE persisted_next_term IS NOT NULL GROUP BY term_number
