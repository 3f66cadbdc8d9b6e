WITH q AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS d
    FROM train_long GROUP BY feature
),
edges AS (
    SELECT feature, CASE WHEN len(d) > 2 THEN ['-infinity'::DOUBLE] || d[2:len(d) - 1] || ['infinity'::DOUBLE]
                         ELSE ['-infinity'::DOUBLE, 'infinity'::DOUBLE] END AS e
    FROM q
),
bins AS (
    SELECT feature, i AS bin, e[i] AS lo, e[i + 1] AS hi FROM edges, range(1, 12) AS r(i) WHERE i < len(e)
),
ref_num AS (
    SELECT b.feature, b.bin, b.lo, b.hi, COUNT(t.x)::DOUBLE / SUM(COUNT(t.x)) OVER (PARTITION BY b.feature) AS e
    FROM bins b LEFT JOIN train_long t ON t.feature = b.feature AND t.x >= b.lo AND t.x < b.hi
    GROUP BY b.feature, b.bin, b.lo, b.hi
),
ref_cat AS (
    SELECT feature, category, COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY feature) AS e
    FROM (SELECT 'program' AS feature, program AS category FROM train WHERE program IS NOT NULL
          UNION ALL SELECT 'entry_type', entry_type FROM train WHERE entry_type IS NOT NULL)
    GROUP BY feature, category
),
cur AS (
    SELECT CASE WHEN json_valid(features) THEN features END AS j FROM prediction_log ORDER BY id DESC LIMIT 1000
),
cur_rows AS (SELECT COUNT(*) AS n FROM cur),
cur_num AS (
    SELECT k.feature, TRY_CAST(json_extract_string(c.j, '$.' || k.feature) AS DOUBLE) AS x
    FROM cur c, (SELECT DISTINCT feature FROM ref_num) k
),
cur_num_ok AS (SELECT * FROM cur_num WHERE x IS NOT NULL AND NOT isnan(x)),
num_tot AS (SELECT feature, COUNT(*) AS nn FROM cur_num_ok GROUP BY feature),
num_share AS (
    SELECT r.feature, r.bin, r.e, COUNT(c.x)::DOUBLE / t.nn AS a
    FROM ref_num r JOIN num_tot t ON t.feature = r.feature
    LEFT JOIN cur_num_ok c ON c.feature = r.feature AND c.x >= r.lo AND c.x < r.hi
    GROUP BY r.feature, r.bin, r.e, t.nn
),
cur_cat AS (
    SELECT k.feature, json_extract_string(c.j, '$.' || k.feature) AS v
    FROM cur c, (SELECT DISTINCT feature FROM ref_cat) k
),
cat_tot AS (SELECT feature, COUNT(*) AS nn FROM cur_cat WHERE v IS NOT NULL GROUP BY feature),
cat_share AS (
    SELECT r.feature, r.category, r.e, COUNT(c.v)::DOUBLE / t.nn AS a
    FROM ref_cat r JOIN cat_tot t ON t.feature = r.feature
    LEFT JOIN cur_cat c ON c.feature = r.feature AND c.v = r.category
    GROUP BY r.feature, r.category, r.e, t.nn
),
psi AS (
    SELECT feature, SUM((GREATEST(a, 1e-4) - GREATEST(e, 1e-4)) * ln(GREATEST(a, 1e-4) / GREATEST(e, 1e-4))) AS psi
    FROM (SELECT feature, a, e FROM num_share UNION ALL SELECT feature, a, e FROM cat_share)
    GROUP BY feature
),
inputs(feature, pos) AS (VALUES
    ('term_number', 0), ('enrollment_intensity_numeric', 1), ('credits_attempted', 2), ('credits_completed', 3),
    ('credit_completion_rate', 4), ('cumulative_credits_attempted', 5), ('cumulative_credits_completed', 6),
    ('cumulative_credit_completion_rate', 7), ('term_gpa', 8), ('cumulative_gpa', 9), ('gpa_change', 10),
    ('academic_momentum', 11), ('courses_withdrawn', 12), ('cumulative_withdrawals', 13), ('courses_repeated', 14),
    ('cumulative_repeats', 15), ('advising_contact_flag', 16), ('financial_aid_flag', 17),
    ('prior_term_enrolled_flag', 18), ('program', 19), ('entry_type', 20)
),
rep AS (
    SELECT i.feature, i.pos, CASE WHEN (SELECT n FROM cur_rows) >= 30 THEN p.psi END AS psi
    FROM inputs i LEFT JOIN psi p ON p.feature = i.feature
),
st AS (
    SELECT *, CASE WHEN psi IS NULL THEN 'insufficient_data' WHEN psi < 0.10 THEN 'stable'
                   WHEN psi < 0.25 THEN 'moderate_shift' ELSE 'significant_shift' END AS status
    FROM rep
),
sev AS (
    SELECT *, CASE status WHEN 'significant_shift' THEN 3 WHEN 'moderate_shift' THEN 2 ELSE 0 END AS s FROM st
)
SELECT feature, psi, status,
       (SELECT status FROM sev ORDER BY s DESC, pos LIMIT 1) AS overall_status,
       (SELECT n FROM cur_rows) AS current_rows
FROM sev
