SELECT student_id, term_id, term_gpa
FROM enrollments
WHERE NOT isnan(term_gpa) AND (term_gpa < 0 OR term_gpa > 4)
