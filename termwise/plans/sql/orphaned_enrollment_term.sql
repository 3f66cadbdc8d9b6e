SELECT e.student_id, e.term_id
FROM enrollments e
WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE t.term_id = e.term_id)
