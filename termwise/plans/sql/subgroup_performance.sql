WITH sliced AS (
    SELECT 'age_band' AS attribute, age_band AS value_label, persisted_next_term AS y, persistence_probability AS p FROM test WHERE age_band IS NOT NULL
    UNION ALL
    SELECT 'gender', gender, persisted_next_term, persistence_probability FROM test WHERE gender IS NOT NULL
    UNION ALL
    SELECT 'first_gen_flag', CAST(first_gen_flag AS VARCHAR), persisted_next_term, persistence_probability FROM test WHERE first_gen_flag IS NOT NULL
    UNION ALL
    SELECT 'distance_from_campus_band', distance_from_campus_band, persisted_next_term, persistence_probability FROM test WHERE distance_from_campus_band IS NOT NULL
),
c AS (
    SELECT attribute, value_label, COUNT(*) AS n, AVG(y) AS positive_rate, SUM(y) AS pos, COUNT(*) - SUM(y) AS neg,
           COUNT(*) FILTER (WHERE y = 0 AND p >= 0.5) AS fp, COUNT(*) FILTER (WHERE y = 1 AND p < 0.5) AS fn,
           COUNT(*) FILTER (WHERE y = 1 AND p >= 0.5) AS tp, AVG((p - y) ^ 2) AS brier_score
    FROM sliced GROUP BY attribute, value_label
),
auc AS (
    SELECT a.attribute, a.value_label,
           SUM(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) / COUNT(*) AS roc_auc
    FROM sliced a JOIN sliced b ON a.attribute = b.attribute AND a.value_label = b.value_label AND a.y = 1 AND b.y = 0
    GROUP BY a.attribute, a.value_label
),
by_score AS (SELECT attribute, value_label, p, SUM(y) AS pos, COUNT(*) AS k FROM sliced GROUP BY attribute, value_label, p),
ap AS (
    SELECT b.attribute, b.value_label, SUM(b.pos::DOUBLE / c.pos * b.tp / b.kk) AS average_precision
    FROM (SELECT attribute, value_label, pos,
                 SUM(pos) OVER (PARTITION BY attribute, value_label ORDER BY p DESC) AS tp,
                 SUM(k) OVER (PARTITION BY attribute, value_label ORDER BY p DESC) AS kk FROM by_score) b
    JOIN c ON c.attribute = b.attribute AND c.value_label = b.value_label
    GROUP BY b.attribute, b.value_label
),
diverse AS (
    SELECT c.attribute, c.value_label, c.n::DOUBLE AS n, c.positive_rate,
           COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision, COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS recall,
           COALESCE(2.0 * tp / NULLIF(2 * tp + fp + fn, 0), 0) AS f1, auc.roc_auc, ap.average_precision, c.brier_score
    FROM c JOIN auc USING (attribute, value_label) JOIN ap USING (attribute, value_label)
    WHERE c.pos > 0 AND c.neg > 0
)
SELECT attribute, value_label, metric, value, NULL::VARCHAR AS note
FROM (UNPIVOT diverse ON n, positive_rate, precision, recall, f1, roc_auc, average_precision, brier_score INTO NAME metric VALUE value)
UNION ALL
SELECT attribute, value_label, 'n', n::DOUBLE, NULL FROM c WHERE pos = 0 OR neg = 0
UNION ALL
SELECT attribute, value_label, 'note', NULL, 'insufficient class diversity' FROM c WHERE pos = 0 OR neg = 0
