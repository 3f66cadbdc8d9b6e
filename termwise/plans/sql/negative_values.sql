SELECT student_id, term_id
FROM enrollments
WHERE credits_attempted < 0 OR credits_completed < 0 OR courses_withdrawn < 0 OR courses_repeated < 0
