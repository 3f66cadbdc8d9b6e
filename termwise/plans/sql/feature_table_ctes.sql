-- The loaded panel and its feature table as DuckDB CTEs (no WITH keyword): text normalised,
-- copies collapsed, invalid rows dropped, features from windows, adjacency from EXISTS.
terms_n AS (
    SELECT trim(term_id) AS term_id, term_order FROM terms
),
students_n AS (
    SELECT DISTINCT
        trim(student_id) AS student_id,
        lower(trim(entry_type)) AS entry_type,
        CASE lower(trim(program))
            WHEN 'undeclared' THEN 'Undeclared'
            WHEN 'business administration' THEN 'Business Administration'
            WHEN 'nursing science' THEN 'Nursing Science'
            WHEN 'mechanical engineering' THEN 'Mechanical Engineering'
            WHEN 'psychology' THEN 'Psychology'
            WHEN 'computer science' THEN 'Computer Science'
            WHEN 'liberal studies' THEN 'Liberal Studies'
            WHEN 'biology' THEN 'Biology'
            ELSE trim(program)
        END AS program,
        trim(entry_term_id) AS entry_term_id,
        expected_program_terms,
        trim(age_band) AS age_band,
        trim(gender) AS gender,
        first_gen_flag,
        trim(distance_from_campus_band) AS distance_from_campus_band
    FROM students
),
students_ok AS (
    SELECT s.* FROM students_n s
    WHERE (SELECT COUNT(*) FROM students_n d WHERE d.student_id = s.student_id) = 1
      AND s.entry_term_id IN (SELECT term_id FROM terms_n)
      AND s.expected_program_terms >= 1
),
enrollments_n AS (
    SELECT DISTINCT
        trim(student_id) AS student_id, trim(term_id) AS term_id, term_number,
        lower(trim(enrollment_intensity)) AS enrollment_intensity,
        credits_attempted, credits_completed, term_gpa, courses_withdrawn, courses_repeated,
        advising_contact_flag, financial_aid_flag, is_graduating_term, censored_flag, persisted_next_term
    FROM enrollments
),
key_counts AS (
    SELECT student_id, term_id, COUNT(*) AS n FROM enrollments_n GROUP BY student_id, term_id
),
number_counts AS (
    SELECT student_id, term_number, COUNT(*) AS n FROM enrollments_n GROUP BY student_id, term_number
),
accepted AS (
    SELECT e.*, t.term_order, s.program, s.entry_type, s.age_band, s.gender, s.first_gen_flag,
           s.distance_from_campus_band
    FROM enrollments_n e
    JOIN key_counts kc ON kc.student_id = e.student_id AND kc.term_id = e.term_id AND kc.n = 1
    JOIN number_counts nc ON nc.student_id = e.student_id AND nc.term_number = e.term_number AND nc.n = 1
    JOIN students_ok s ON s.student_id = e.student_id
    JOIN terms_n t ON t.term_id = e.term_id
    WHERE e.term_gpa IS NOT NULL AND NOT isnan(e.term_gpa) AND e.term_gpa >= 0 AND e.term_gpa <= 4
      AND e.credits_attempted IS NOT NULL AND e.credits_completed IS NOT NULL
      AND e.enrollment_intensity IN ('full_time', 'part_time')
      AND e.credits_attempted >= 0 AND e.credits_completed >= 0
      AND e.courses_withdrawn >= 0 AND e.courses_repeated >= 0
      AND e.credits_completed <= e.credits_attempted
      AND e.advising_contact_flag IN (0, 1) AND e.financial_aid_flag IN (0, 1)
      AND e.is_graduating_term IN (0, 1) AND e.censored_flag IN (0, 1)
),
feature_table AS (
    SELECT
        a.student_id, a.term_id, a.term_order, a.term_number, a.program, a.entry_type, a.age_band,
        a.gender, a.first_gen_flag, a.distance_from_campus_band, a.enrollment_intensity,
        CASE WHEN a.enrollment_intensity = 'full_time' THEN 1 ELSE 0 END AS enrollment_intensity_numeric,
        a.credits_attempted, a.credits_completed,
        COALESCE(a.credits_completed::DOUBLE / NULLIF(a.credits_attempted, 0), 0.0) AS credit_completion_rate,
        SUM(a.credits_attempted) OVER running AS cumulative_credits_attempted,
        SUM(a.credits_completed) OVER running AS cumulative_credits_completed,
        COALESCE((SUM(a.credits_completed) OVER running)::DOUBLE / NULLIF(SUM(a.credits_attempted) OVER running, 0), 0.0)
            AS cumulative_credit_completion_rate,
        a.term_gpa,
        AVG(a.term_gpa) OVER running AS cumulative_gpa,
        COALESCE(a.term_gpa - LAG(a.term_gpa) OVER ordered, 0.0) AS gpa_change,
        COALESCE(a.term_gpa - AVG(a.term_gpa) OVER (PARTITION BY a.student_id ORDER BY a.term_order
                                                    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS academic_momentum,
        a.courses_withdrawn, SUM(a.courses_withdrawn) OVER running AS cumulative_withdrawals,
        a.courses_repeated, SUM(a.courses_repeated) OVER running AS cumulative_repeats,
        a.advising_contact_flag, a.financial_aid_flag,
        CASE WHEN EXISTS (SELECT 1 FROM accepted p WHERE p.student_id = a.student_id AND p.term_order = a.term_order - 1)
             THEN 1 ELSE 0 END AS prior_term_enrolled_flag,
        a.is_graduating_term, a.censored_flag,
        CASE WHEN a.is_graduating_term = 1 OR a.censored_flag = 1 THEN NULL
             WHEN EXISTS (SELECT 1 FROM accepted n WHERE n.student_id = a.student_id AND n.term_order = a.term_order + 1)
             THEN 1 ELSE 0 END AS persisted_next_term
    FROM accepted a
    WINDOW running AS (PARTITION BY a.student_id ORDER BY a.term_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           ordered AS (PARTITION BY a.student_id ORDER BY a.term_order)
)
