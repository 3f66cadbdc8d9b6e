SELECT COUNT(DISTINCT student_id) AS students, COUNT(*) AS rows,
       COUNT(persisted_next_term) AS labeled, AVG(persisted_next_term) AS persistence_rate
FROM feature_table
