WITH differences AS (
    SELECT r.client_id, unnest([
               {'feature': 'term_number', 'd': abs(r.term_number::DOUBLE - f.term_number::DOUBLE)},
               {'feature': 'credits_attempted', 'd': abs(r.credits_attempted::DOUBLE - f.credits_attempted::DOUBLE)},
               {'feature': 'credits_completed', 'd': abs(r.credits_completed::DOUBLE - f.credits_completed::DOUBLE)},
               {'feature': 'credit_completion_rate', 'd': abs(r.credit_completion_rate::DOUBLE - f.credit_completion_rate::DOUBLE)},
               {'feature': 'cumulative_credits_attempted', 'd': abs(r.cumulative_credits_attempted::DOUBLE - f.cumulative_credits_attempted::DOUBLE)},
               {'feature': 'cumulative_credits_completed', 'd': abs(r.cumulative_credits_completed::DOUBLE - f.cumulative_credits_completed::DOUBLE)},
               {'feature': 'cumulative_credit_completion_rate', 'd': abs(r.cumulative_credit_completion_rate::DOUBLE - f.cumulative_credit_completion_rate::DOUBLE)},
               {'feature': 'term_gpa', 'd': abs(r.term_gpa::DOUBLE - f.term_gpa::DOUBLE)},
               {'feature': 'cumulative_gpa', 'd': abs(r.cumulative_gpa::DOUBLE - f.cumulative_gpa::DOUBLE)},
               {'feature': 'gpa_change', 'd': abs(r.gpa_change::DOUBLE - f.gpa_change::DOUBLE)},
               {'feature': 'academic_momentum', 'd': abs(r.academic_momentum::DOUBLE - f.academic_momentum::DOUBLE)},
               {'feature': 'courses_withdrawn', 'd': abs(r.courses_withdrawn::DOUBLE - f.courses_withdrawn::DOUBLE)},
               {'feature': 'cumulative_withdrawals', 'd': abs(r.cumulative_withdrawals::DOUBLE - f.cumulative_withdrawals::DOUBLE)},
               {'feature': 'courses_repeated', 'd': abs(r.courses_repeated::DOUBLE - f.courses_repeated::DOUBLE)},
               {'feature': 'cumulative_repeats', 'd': abs(r.cumulative_repeats::DOUBLE - f.cumulative_repeats::DOUBLE)},
               {'feature': 'advising_contact_flag', 'd': abs(r.advising_contact_flag::DOUBLE - f.advising_contact_flag::DOUBLE)},
               {'feature': 'financial_aid_flag', 'd': abs(r.financial_aid_flag::DOUBLE - f.financial_aid_flag::DOUBLE)},
               {'feature': 'prior_term_enrolled_flag', 'd': abs(r.prior_term_enrolled_flag::DOUBLE - f.prior_term_enrolled_flag::DOUBLE)},
               {'feature': 'enrollment_intensity', 'd': (r.enrollment_intensity <> f.enrollment_intensity)::INT::DOUBLE},
               {'feature': 'program', 'd': (r.program <> f.program)::INT::DOUBLE},
               {'feature': 'entry_type', 'd': (r.entry_type <> f.entry_type)::INT::DOUBLE}
           ]) AS u
    FROM (SELECT DISTINCT * FROM scoring_requests) r
    JOIN feature_table f ON r.record_id = f.student_id || ':' || f.term_id
),
known AS (
    SELECT client_id, u.feature AS feature, CASE WHEN NOT isnan(u.d) THEN u.d END AS d FROM differences
)
SELECT client_id, feature, COUNT(*) AS matched, COUNT(*) - COUNT(d) AS missing,
       AVG(d) AS mean_difference, MAX(d) AS max_difference
FROM known
GROUP BY client_id, feature
