WITH student_reasons AS (
    SELECT s.student_id, list_filter([
        CASE WHEN (SELECT COUNT(*) FROM students_n d WHERE d.student_id = s.student_id) > 1 THEN 'duplicate_key' END,
        CASE WHEN s.entry_term_id NOT IN (SELECT term_id FROM terms_n) OR s.entry_term_id IS NULL THEN 'unknown_entry_term' END,
        CASE WHEN s.expected_program_terms IS NULL OR s.expected_program_terms < 1 THEN 'bad_expected_terms' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM students_n s
),
enrollment_reasons AS (
    SELECT e.student_id, e.term_id, list_filter([
        CASE WHEN kc.n > 1 THEN 'duplicate_key' END,
        CASE WHEN nc.n > 1 THEN 'duplicate_term_number' END,
        CASE WHEN e.student_id IN (SELECT student_id FROM students_n) AND e.student_id NOT IN (SELECT student_id FROM students_ok)
             THEN 'rejected_student' END,
        CASE WHEN e.student_id NOT IN (SELECT student_id FROM students_n) THEN 'unknown_student' END,
        CASE WHEN e.term_id NOT IN (SELECT term_id FROM terms_n) THEN 'unknown_term' END,
        CASE WHEN e.term_gpa IS NULL OR isnan(e.term_gpa) OR e.credits_attempted IS NULL OR e.credits_completed IS NULL
                  OR e.enrollment_intensity IS NULL THEN 'missing_required' END,
        CASE WHEN NOT isnan(e.term_gpa) AND (e.term_gpa < 0 OR e.term_gpa > 4) THEN 'gpa_out_of_range' END,
        CASE WHEN e.credits_attempted < 0 OR e.credits_completed < 0 OR e.courses_withdrawn < 0 OR e.courses_repeated < 0
             THEN 'negative_count' END,
        CASE WHEN e.credits_completed > e.credits_attempted THEN 'completed_exceeds_attempted' END,
        CASE WHEN e.enrollment_intensity IS NOT NULL AND e.enrollment_intensity NOT IN ('full_time', 'part_time') THEN 'bad_enum' END,
        CASE WHEN COALESCE(e.advising_contact_flag NOT IN (0, 1), TRUE) OR COALESCE(e.financial_aid_flag NOT IN (0, 1), TRUE)
                  OR COALESCE(e.is_graduating_term NOT IN (0, 1), TRUE) OR COALESCE(e.censored_flag NOT IN (0, 1), TRUE)
             THEN 'bad_flag' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM enrollments_n e
    JOIN key_counts kc ON kc.student_id = e.student_id AND kc.term_id = e.term_id
    JOIN number_counts nc ON nc.student_id = e.student_id AND nc.term_number = e.term_number
),
keyed AS (
    SELECT 'students' AS table_name, student_id, NULL::VARCHAR AS term_id, reasons FROM student_reasons WHERE len(reasons) > 0
    UNION ALL
    SELECT 'enrollments', student_id, term_id, reasons FROM enrollment_reasons WHERE len(reasons) > 0
)
SELECT table_name, student_id, term_id, list_sort(list_distinct(flatten(list(reasons)))) AS reasons
FROM keyed GROUP BY table_name, student_id, term_id
