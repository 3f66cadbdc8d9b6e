SELECT student_id, term_id, is_graduating_term, censored_flag,
       CAST(persisted_next_term AS INTEGER) AS persisted_next_term
FROM enrollments
WHERE (is_graduating_term = 1 OR censored_flag = 1)
  AND persisted_next_term IS NOT NULL AND NOT isnan(persisted_next_term)
