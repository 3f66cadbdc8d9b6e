WITH entry AS (
    SELECT student_id, MIN(term_order) AS entry_term_order FROM feature_table GROUP BY student_id
),
cohort AS (
    SELECT entry_term_order, COUNT(*) AS cohort_size FROM entry GROUP BY entry_term_order
),
grid AS (
    SELECT c.entry_term_order, c.cohort_size, k.k
    FROM cohort c, range(0, 1000) AS k(k)
    WHERE k.k <= (SELECT MAX(term_order) FROM terms) - c.entry_term_order
)
SELECT g.entry_term_order, CAST(g.k AS INTEGER) AS k, g.cohort_size,
       COUNT(f.student_id) AS enrolled, COUNT(f.student_id)::DOUBLE / g.cohort_size AS share
FROM grid g
LEFT JOIN entry e ON e.entry_term_order = g.entry_term_order
LEFT JOIN feature_table f ON f.student_id = e.student_id AND f.term_order = e.entry_term_order + g.k
GROUP BY g.entry_term_order, g.k, g.cohort_size
