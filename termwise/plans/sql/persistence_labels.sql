WITH keyed AS (
    SELECT e.student_id, e.term_id, t.term_order,
           MAX(e.is_graduating_term) AS graduating, MAX(e.censored_flag) AS censored
    FROM enrollments e JOIN terms t ON t.term_id = e.term_id
    GROUP BY e.student_id, e.term_id, t.term_order
)
SELECT k.student_id, k.term_id, k.term_order,
       CASE WHEN k.graduating = 1 OR k.censored = 1 THEN NULL
            WHEN EXISTS (SELECT 1 FROM keyed n WHERE n.student_id = k.student_id AND n.term_order = k.term_order + 1) THEN 1
            ELSE 0 END AS persisted_next_term
FROM keyed k
