-- Labeled feature rows of the training (term_order <= 18) and test (term_order > 20) periods.
periods AS (
    SELECT CASE WHEN term_order <= 18 THEN 'train' ELSE 'test' END AS period, *
    FROM feature_table WHERE persisted_next_term IS NOT NULL AND (term_order <= 18 OR term_order > 20)
)
