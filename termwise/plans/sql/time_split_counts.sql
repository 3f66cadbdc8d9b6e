WITH s AS (
    SELECT CASE WHEN term_order <= 18 THEN 'train' WHEN term_order <= 20 THEN 'validation' ELSE 'test' END AS split,
           persisted_next_term
    FROM feature_table
),
names(split) AS (VALUES ('train'), ('validation'), ('test'))
SELECT n.split, COUNT(s.split) AS rows, COUNT(s.persisted_next_term) AS labeled,
       COALESCE(SUM(s.persisted_next_term), 0) AS persisted,
       SUM(s.persisted_next_term)::DOUBLE / NULLIF(COUNT(s.persisted_next_term), 0) AS positive_rate
FROM names n LEFT JOIN s ON s.split = n.split
GROUP BY n.split
