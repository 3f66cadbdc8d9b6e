WITH test_long AS (
    SELECT n.student_id, n.term_id, n.feature, n.x
    FROM numeric_long n JOIN test t ON t.student_id = n.student_id AND t.term_id = n.term_id
),
numeric_mean AS (
    SELECT c.feature, AVG(abs(c.weight * (l.x - c.center) / c.scale)) AS m
    FROM test_long l JOIN card c ON c.feature = l.feature AND c.category IS NULL
    GROUP BY c.feature
),
category_mean AS (
    SELECT f.feature, AVG(abs(COALESCE(c.weight, 0))) AS m
    FROM (SELECT 'program' AS feature, program AS v FROM test UNION ALL SELECT 'entry_type', entry_type FROM test) f
    LEFT JOIN card c ON c.feature = f.feature AND c.category = f.v
    GROUP BY f.feature
),
inputs(feature, pos) AS (VALUES
    ('term_number', 0), ('enrollment_intensity_numeric', 1), ('credits_attempted', 2), ('credits_completed', 3),
    ('credit_completion_rate', 4), ('cumulative_credits_attempted', 5), ('cumulative_credits_completed', 6),
    ('cumulative_credit_completion_rate', 7), ('term_gpa', 8), ('cumulative_gpa', 9), ('gpa_change', 10),
    ('academic_momentum', 11), ('courses_withdrawn', 12), ('cumulative_withdrawals', 13), ('courses_repeated', 14),
    ('cumulative_repeats', 15), ('advising_contact_flag', 16), ('financial_aid_flag', 17),
    ('prior_term_enrolled_flag', 18), ('program', 19), ('entry_type', 20)
),
scored_inputs AS (
    SELECT i.feature, i.pos, COALESCE(n.m, c.m, 0.0) AS mean_abs_contribution
    FROM inputs i LEFT JOIN numeric_mean n ON n.feature = i.feature LEFT JOIN category_mean c ON c.feature = i.feature
)
SELECT feature, mean_abs_contribution,
       CAST(row_number() OVER (ORDER BY mean_abs_contribution DESC, pos) AS INTEGER) AS rank
FROM scored_inputs
