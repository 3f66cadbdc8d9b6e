SELECT student_id, term_number, COUNT(*) AS n
FROM enrollments
GROUP BY student_id, term_number
HAVING COUNT(*) > 1
