-- Every feature row (labeled or not) with the active card's margin, once as intercept plus the summed
-- contributions and once as intercept plus weight times standardised value summed in a different order.
all_long AS (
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
        FROM feature_table
    ) ON COLUMNS(* EXCLUDE (student_id, term_id)) INTO NAME feature VALUE x
),
active_card AS (
    SELECT w.* FROM model_weights w JOIN model_versions v ON v.model_version = w.model_version AND v.active
),
parts AS (
    SELECT l.student_id, l.term_id,
           SUM(COALESCE(c.weight * (l.x - c.center) / c.scale, 0)) AS contrib,
           SUM(COALESCE(c.weight / c.scale * l.x - c.weight * c.center / c.scale, 0)) AS direct
    FROM all_long l LEFT JOIN active_card c ON c.feature = l.feature AND c.category IS NULL
    GROUP BY l.student_id, l.term_id
),
cats AS (
    SELECT f.student_id, f.term_id, COALESCE(SUM(c.weight), 0) AS s
    FROM feature_table f LEFT JOIN active_card c
      ON c.category IS NOT NULL
     AND ((c.feature = 'program' AND c.category = f.program) OR (c.feature = 'entry_type' AND c.category = f.entry_type))
    GROUP BY f.student_id, f.term_id
),
scored_all AS (
    SELECT p.student_id, p.term_id,
           (SELECT intercept FROM model_versions WHERE active) + p.contrib + k.s AS margin_sum,
           (SELECT intercept FROM model_versions WHERE active) + p.direct + k.s AS margin
    FROM parts p JOIN cats k ON k.student_id = p.student_id AND k.term_id = p.term_id
)
