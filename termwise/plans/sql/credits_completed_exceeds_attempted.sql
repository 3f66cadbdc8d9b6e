SELECT student_id, term_id, credits_attempted, credits_completed
FROM enrollments
WHERE credits_completed > credits_attempted
