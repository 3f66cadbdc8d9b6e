WITH dated AS (
    SELECT e.student_id, e.term_id, t.term_order,
           CASE WHEN isnan(e.persisted_next_term) THEN NULL
                ELSE CAST(e.persisted_next_term AS INTEGER) END AS label
    FROM enrollments e JOIN terms t ON t.term_id = e.term_id
),
checked AS (
    SELECT d.*,
           CASE WHEN EXISTS (SELECT 1 FROM dated n
                             WHERE n.student_id = d.student_id AND n.term_order = d.term_order + 1)
                THEN 1 ELSE 0 END AS has_next
    FROM dated d
)
SELECT student_id, term_id, term_order, label AS persisted_next_term, has_next
FROM checked
WHERE label IS NOT NULL AND label <> has_next
