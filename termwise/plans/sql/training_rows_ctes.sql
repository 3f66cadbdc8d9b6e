-- Labeled feature rows of the training period (term_order <= 18) and the 19 numeric inputs in long form.
train AS (
    SELECT * FROM feature_table WHERE persisted_next_term IS NOT NULL AND term_order <= 18
),
train_long AS (
    UNPIVOT (
        SELECT term_number::DOUBLE AS term_number, enrollment_intensity_numeric::DOUBLE AS enrollment_intensity_numeric,
               credits_attempted::DOUBLE AS credits_attempted, credits_completed::DOUBLE AS credits_completed,
               credit_completion_rate, cumulative_credits_attempted::DOUBLE AS cumulative_credits_attempted,
               cumulative_credits_completed::DOUBLE AS cumulative_credits_completed, cumulative_credit_completion_rate,
               term_gpa, cumulative_gpa, gpa_change, academic_momentum,
               courses_withdrawn::DOUBLE AS courses_withdrawn, cumulative_withdrawals::DOUBLE AS cumulative_withdrawals,
               courses_repeated::DOUBLE AS courses_repeated, cumulative_repeats::DOUBLE AS cumulative_repeats,
               advising_contact_flag::DOUBLE AS advising_contact_flag, financial_aid_flag::DOUBLE AS financial_aid_flag,
               prior_term_enrolled_flag::DOUBLE AS prior_term_enrolled_flag
        FROM train
    ) ON COLUMNS(*) INTO NAME feature VALUE x
)
