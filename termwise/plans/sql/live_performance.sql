WITH latest AS (
    SELECT * FROM checked WHERE len(errors) = 0 AND record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sent_at DESC, request_id DESC) = 1
),
active AS (
    SELECT * FROM model_versions WHERE active
),
card AS (
    SELECT w.* FROM model_weights w JOIN active a ON a.model_version = w.model_version
),
inputs AS (
    UNPIVOT (
        SELECT record_id, (enrollment_intensity = 'full_time')::INT::DOUBLE AS enrollment_intensity_numeric,
               term_number::DOUBLE AS term_number,
               credits_attempted::DOUBLE AS credits_attempted,
               credits_completed::DOUBLE AS credits_completed,
               credit_completion_rate::DOUBLE AS credit_completion_rate,
               cumulative_credits_attempted::DOUBLE AS cumulative_credits_attempted,
               cumulative_credits_completed::DOUBLE AS cumulative_credits_completed,
               cumulative_credit_completion_rate::DOUBLE AS cumulative_credit_completion_rate,
               term_gpa::DOUBLE AS term_gpa,
               cumulative_gpa::DOUBLE AS cumulative_gpa,
               gpa_change::DOUBLE AS gpa_change,
               academic_momentum::DOUBLE AS academic_momentum,
               courses_withdrawn::DOUBLE AS courses_withdrawn,
               cumulative_withdrawals::DOUBLE AS cumulative_withdrawals,
               courses_repeated::DOUBLE AS courses_repeated,
               cumulative_repeats::DOUBLE AS cumulative_repeats,
               advising_contact_flag::DOUBLE AS advising_contact_flag,
               financial_aid_flag::DOUBLE AS financial_aid_flag,
               prior_term_enrolled_flag::DOUBLE AS prior_term_enrolled_flag
        FROM latest
    ) ON COLUMNS(* EXCLUDE (record_id)) INTO NAME feature VALUE x
),
parts AS (
    SELECT i.record_id, c.weight * (i.x - c.center) / c.scale AS part
    FROM inputs i JOIN card c ON c.feature = i.feature AND c.category IS NULL
    UNION ALL
    SELECT l.record_id, c.weight
    FROM latest l JOIN card c ON (c.feature = 'program' AND c.category = l.program)
                              OR (c.feature = 'entry_type' AND c.category = l.entry_type)
),
scores AS (
    SELECT record_id, 1.0 / (1.0 + exp(-(any_value(a.platt_a) * (any_value(a.intercept) + SUM(part)) + any_value(a.platt_b)))) AS p
    FROM parts CROSS JOIN active a GROUP BY record_id
),
held AS (
    SELECT f.term_order, f.persisted_next_term AS y, s.p
    FROM feature_table f LEFT JOIN scores s ON s.record_id = f.student_id || ':' || f.term_id
    WHERE f.persisted_next_term IS NOT NULL
),
pairs AS (
    SELECT a.term_order, AVG(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS roc_auc
    FROM held a JOIN held b ON a.term_order = b.term_order AND a.y = 1 AND b.y = 0 AND a.p IS NOT NULL AND b.p IS NOT NULL
    GROUP BY a.term_order
)
SELECT h.term_order, COUNT(*) AS labeled_rows, COUNT(h.p) AS scored_rows, AVG(h.p) AS mean_predicted,
       AVG(h.y) FILTER (WHERE h.p IS NOT NULL) AS observed_rate, AVG((h.p - h.y) ^ 2) AS brier_score, any_value(pairs.roc_auc) AS roc_auc
FROM held h LEFT JOIN pairs ON pairs.term_order = h.term_order
GROUP BY h.term_order
