SELECT student_id, term_id
FROM enrollments
WHERE term_gpa IS NULL OR isnan(term_gpa)
   OR credits_attempted IS NULL OR credits_completed IS NULL
   OR enrollment_intensity IS NULL
