SELECT student_id, COUNT(*) AS terms_attended, MIN(term_order) AS first_term_order, MAX(term_order) AS last_term_order,
       CAST(MAX(term_order) - MIN(term_order) + 1 - COUNT(*) AS INTEGER) AS gaps,
       CASE WHEN arg_max(is_graduating_term, term_order) = 1 THEN 'graduated'
            WHEN arg_max(censored_flag, term_order) = 1 THEN 'still_enrolled'
            ELSE 'stopped_out' END AS outcome
FROM feature_table
GROUP BY student_id
