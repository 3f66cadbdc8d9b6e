SELECT student_id, term_id, COUNT(*) AS n
FROM enrollments
GROUP BY student_id, term_id
HAVING COUNT(*) > 1
