SELECT student_id, term_id
FROM enrollments
WHERE is_graduating_term = 0 AND censored_flag = 0
  AND (persisted_next_term IS NULL OR isnan(persisted_next_term))
