SELECT student_id, term_id, term_order, split, persisted_next_term, persistence_probability,
       risk_probability, risk_category, model_version
FROM cohort
