-- Distinct scoring requests with the list of fields that break the scoring record's rules,
-- in record order (a null or NaN value breaks every rule).
requests AS (
    SELECT DISTINCT * FROM scoring_requests
),
checked AS (
    SELECT *, list_filter([
        CASE WHEN term_number IS NULL OR NOT (term_number >= 1) THEN 'term_number' END,
        CASE WHEN enrollment_intensity IS NULL OR enrollment_intensity NOT IN ('full_time', 'part_time') THEN 'enrollment_intensity' END,
        CASE WHEN credits_attempted IS NULL OR NOT (credits_attempted BETWEEN 0 AND 30) THEN 'credits_attempted' END,
        CASE WHEN credits_completed IS NULL OR NOT (credits_completed BETWEEN 0 AND 30) THEN 'credits_completed' END,
        CASE WHEN credit_completion_rate IS NULL OR isnan(credit_completion_rate) OR NOT (credit_completion_rate BETWEEN 0 AND 1) THEN 'credit_completion_rate' END,
        CASE WHEN cumulative_credits_attempted IS NULL OR NOT (cumulative_credits_attempted >= 0) THEN 'cumulative_credits_attempted' END,
        CASE WHEN cumulative_credits_completed IS NULL OR NOT (cumulative_credits_completed >= 0) THEN 'cumulative_credits_completed' END,
        CASE WHEN cumulative_credit_completion_rate IS NULL OR isnan(cumulative_credit_completion_rate) OR NOT (cumulative_credit_completion_rate BETWEEN 0 AND 1) THEN 'cumulative_credit_completion_rate' END,
        CASE WHEN term_gpa IS NULL OR isnan(term_gpa) OR NOT (term_gpa BETWEEN 0 AND 4) THEN 'term_gpa' END,
        CASE WHEN cumulative_gpa IS NULL OR isnan(cumulative_gpa) OR NOT (cumulative_gpa BETWEEN 0 AND 4) THEN 'cumulative_gpa' END,
        CASE WHEN gpa_change IS NULL OR isnan(gpa_change) OR NOT (gpa_change BETWEEN -4 AND 4) THEN 'gpa_change' END,
        CASE WHEN academic_momentum IS NULL OR isnan(academic_momentum) OR NOT (academic_momentum BETWEEN -4 AND 4) THEN 'academic_momentum' END,
        CASE WHEN courses_withdrawn IS NULL OR NOT (courses_withdrawn BETWEEN 0 AND 20) THEN 'courses_withdrawn' END,
        CASE WHEN cumulative_withdrawals IS NULL OR NOT (cumulative_withdrawals >= 0) THEN 'cumulative_withdrawals' END,
        CASE WHEN courses_repeated IS NULL OR NOT (courses_repeated BETWEEN 0 AND 20) THEN 'courses_repeated' END,
        CASE WHEN cumulative_repeats IS NULL OR NOT (cumulative_repeats >= 0) THEN 'cumulative_repeats' END,
        CASE WHEN advising_contact_flag IS NULL OR advising_contact_flag NOT IN (0, 1) THEN 'advising_contact_flag' END,
        CASE WHEN financial_aid_flag IS NULL OR financial_aid_flag NOT IN (0, 1) THEN 'financial_aid_flag' END,
        CASE WHEN prior_term_enrolled_flag IS NULL OR prior_term_enrolled_flag NOT IN (0, 1) THEN 'prior_term_enrolled_flag' END,
        CASE WHEN program IS NULL OR program NOT IN ('Undeclared', 'Business Administration', 'Nursing Science',
             'Mechanical Engineering', 'Psychology', 'Computer Science', 'Liberal Studies', 'Biology') THEN 'program' END,
        CASE WHEN entry_type IS NULL OR entry_type NOT IN ('first_time', 'transfer') THEN 'entry_type' END
    ], lambda x: x IS NOT NULL) AS errors
    FROM requests
)
