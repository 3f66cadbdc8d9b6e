-- The active score card applied to labeled feature rows, as DuckDB CTEs that follow
-- feature_table_ctes.sql: numeric inputs unpivoted and joined to the weights table.
active AS (
    SELECT * FROM model_versions WHERE active
),
card AS (
    SELECT w.* FROM model_weights w JOIN active a ON a.model_version = w.model_version
),
labeled AS (
    SELECT * FROM feature_table WHERE persisted_next_term IS NOT NULL
),
numeric_long AS (
    UNPIVOT (
        SELECT student_id, term_id,
               term_number::DOUBLE AS term_number, enrollment_intensity_numeric::DOUBLE AS enrollment_intensity_numeric,
               credits_attempted::DOUBLE AS credits_attempted, credits_completed::DOUBLE AS credits_completed,
               credit_completion_rate, cumulative_credits_attempted::DOUBLE AS cumulative_credits_attempted,
               cumulative_credits_completed::DOUBLE AS cumulative_credits_completed, cumulative_credit_completion_rate,
               term_gpa, cumulative_gpa, gpa_change, academic_momentum,
               courses_withdrawn::DOUBLE AS courses_withdrawn, cumulative_withdrawals::DOUBLE AS cumulative_withdrawals,
               courses_repeated::DOUBLE AS courses_repeated, cumulative_repeats::DOUBLE AS cumulative_repeats,
               advising_contact_flag::DOUBLE AS advising_contact_flag, financial_aid_flag::DOUBLE AS financial_aid_flag,
               prior_term_enrolled_flag::DOUBLE AS prior_term_enrolled_flag
        FROM labeled
    ) ON COLUMNS(* EXCLUDE (student_id, term_id)) INTO NAME feature VALUE x
),
numeric_part AS (
    SELECT l.student_id, l.term_id, SUM(c.weight * (l.x - c.center) / c.scale) AS s
    FROM numeric_long l JOIN card c ON c.feature = l.feature AND c.category IS NULL
    GROUP BY l.student_id, l.term_id
),
category_part AS (
    SELECT f.student_id, f.term_id, SUM(c.weight) AS s
    FROM labeled f JOIN card c
      ON c.category IS NOT NULL
     AND ((c.feature = 'program' AND c.category = f.program) OR (c.feature = 'entry_type' AND c.category = f.entry_type))
    GROUP BY f.student_id, f.term_id
),
scored AS (
    SELECT f.*, m.margin,
           1.0 / (1.0 + exp(-(a.platt_a * m.margin + a.platt_b))) AS persistence_probability,
           a.model_version, a.low_max, a.medium_max,
           CASE WHEN f.term_order <= a.train_max_term_order THEN 'train'
                WHEN f.term_order <= a.validation_max_term_order THEN 'validation' ELSE 'test' END AS split
    FROM labeled f
    CROSS JOIN active a
    JOIN (
        SELECT f2.student_id, f2.term_id,
               (SELECT intercept FROM active) + COALESCE(n.s, 0) + COALESCE(c.s, 0) AS margin
        FROM labeled f2
        LEFT JOIN numeric_part n ON n.student_id = f2.student_id AND n.term_id = f2.term_id
        LEFT JOIN category_part c ON c.student_id = f2.student_id AND c.term_id = f2.term_id
    ) m ON m.student_id = f.student_id AND m.term_id = f.term_id
),
cohort AS (
    SELECT *, 1.0 - persistence_probability AS risk_probability,
           CASE WHEN 1.0 - persistence_probability < low_max THEN 'low'
                WHEN 1.0 - persistence_probability < medium_max THEN 'medium' ELSE 'high' END AS risk_category
    FROM scored
),
test AS (
    SELECT * FROM cohort WHERE split = 'test'
)
