SELECT term_number, COUNT(*) AS labeled, SUM(persisted_next_term) AS persisted,
       SUM(persisted_next_term)::DOUBLE / COUNT(*) AS persistence_rate
FROM feature_table
WHERE persisted_next_term IS NOT NULL
GROUP BY term_number
HAVING COUNT(*) >= 20
