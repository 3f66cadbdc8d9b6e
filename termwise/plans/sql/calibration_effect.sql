WITH staged AS (
    SELECT 'uncalibrated' AS stage, persisted_next_term AS y, 1.0 / (1.0 + exp(-margin)) AS p FROM test
    UNION ALL
    SELECT 'calibrated', persisted_next_term, persistence_probability FROM test
),
c AS (
    SELECT stage,
           COUNT(*) FILTER (WHERE y = 0 AND p >= 0.5) AS fp, COUNT(*) FILTER (WHERE y = 1 AND p < 0.5) AS fn,
           COUNT(*) FILTER (WHERE y = 1 AND p >= 0.5) AS tp, AVG((p - y) ^ 2) AS brier_score, SUM(y) AS pos
    FROM staged GROUP BY stage
),
auc AS (
    SELECT a.stage, SUM(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) / COUNT(*) AS roc_auc
    FROM staged a JOIN staged b ON a.stage = b.stage AND a.y = 1 AND b.y = 0 GROUP BY a.stage
),
by_score AS (SELECT stage, p, SUM(y) AS pos, COUNT(*) AS k FROM staged GROUP BY stage, p),
ap AS (
    SELECT b.stage, SUM(b.pos::DOUBLE / c.pos * b.tp / b.kk) AS average_precision
    FROM (SELECT stage, pos, SUM(pos) OVER (PARTITION BY stage ORDER BY p DESC) AS tp,
                 SUM(k) OVER (PARTITION BY stage ORDER BY p DESC) AS kk FROM by_score) b
    JOIN c ON c.stage = b.stage GROUP BY b.stage
),
m AS (
    SELECT c.stage, COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision, COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS recall,
           COALESCE(2.0 * tp / NULLIF(2 * tp + fp + fn, 0), 0) AS f1, auc.roc_auc, ap.average_precision, c.brier_score
    FROM c JOIN auc USING (stage) JOIN ap USING (stage)
)
SELECT stage, metric, value FROM (UNPIVOT m ON precision, recall, f1, roc_auc, average_precision, brier_score INTO NAME metric VALUE value)
