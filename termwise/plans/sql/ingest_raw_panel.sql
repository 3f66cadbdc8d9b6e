SELECT 'terms' AS table_name, (SELECT COUNT(*) FROM terms) AS rows_read,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM terms_n)) AS rows_loaded, 0 AS rows_rejected
UNION ALL
SELECT 'students', (SELECT COUNT(*) FROM students), (SELECT COUNT(*) FROM students_ok),
       (SELECT COUNT(*) FROM students_n) - (SELECT COUNT(*) FROM students_ok)
UNION ALL
SELECT 'enrollments', (SELECT COUNT(*) FROM enrollments), (SELECT COUNT(*) FROM accepted),
       (SELECT COUNT(*) FROM enrollments_n) - (SELECT COUNT(*) FROM accepted)
