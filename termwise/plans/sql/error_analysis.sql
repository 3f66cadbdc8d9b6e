WITH o AS (
    SELECT CASE WHEN persisted_next_term = 1 AND persistence_probability >= 0.5 THEN 'true_positive'
                WHEN persisted_next_term = 0 AND persistence_probability < 0.5 THEN 'true_negative'
                WHEN persisted_next_term = 0 THEN 'false_positive' ELSE 'false_negative' END AS outcome, *
    FROM test
),
long AS (
    UNPIVOT (SELECT outcome, term_gpa, cumulative_gpa, credit_completion_rate, cumulative_credit_completion_rate,
                    courses_withdrawn::DOUBLE AS courses_withdrawn, courses_repeated::DOUBLE AS courses_repeated,
                    advising_contact_flag::DOUBLE AS advising_contact_flag, financial_aid_flag::DOUBLE AS financial_aid_flag
             FROM o)
    ON COLUMNS(* EXCLUDE (outcome)) INTO NAME feature VALUE x
)
SELECT outcome, feature, COUNT(*) AS n, round(AVG(x), 3) AS mean_value FROM long GROUP BY outcome, feature
