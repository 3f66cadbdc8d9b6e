WITH c AS (
    SELECT COUNT(*) FILTER (WHERE persisted_next_term = 0 AND persistence_probability < 0.5) AS tn,
           COUNT(*) FILTER (WHERE persisted_next_term = 0 AND persistence_probability >= 0.5) AS fp,
           COUNT(*) FILTER (WHERE persisted_next_term = 1 AND persistence_probability < 0.5) AS fn,
           COUNT(*) FILTER (WHERE persisted_next_term = 1 AND persistence_probability >= 0.5) AS tp,
           COUNT(*) AS n, AVG(persisted_next_term) AS positive_rate,
           AVG((persistence_probability - persisted_next_term) ^ 2) AS brier_score
    FROM test
),
auc AS (
    SELECT SUM(CASE WHEN a.persistence_probability > b.persistence_probability THEN 1.0
                    WHEN a.persistence_probability = b.persistence_probability THEN 0.5 ELSE 0.0 END) / COUNT(*) AS roc_auc
    FROM test a JOIN test b ON a.persisted_next_term = 1 AND b.persisted_next_term = 0
),
by_score AS (
    SELECT persistence_probability AS p, SUM(persisted_next_term) AS pos, COUNT(*) AS k FROM test GROUP BY 1
),
ap AS (
    SELECT SUM(pos::DOUBLE / (SELECT SUM(persisted_next_term) FROM test) * tp / kk) AS average_precision
    FROM (SELECT pos, SUM(pos) OVER (ORDER BY p DESC) AS tp, SUM(k) OVER (ORDER BY p DESC) AS kk FROM by_score)
),
m AS (
    SELECT c.*, COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision,
           COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS recall,
           COALESCE(2.0 * tp / NULLIF(2 * tp + fp + fn, 0), 0) AS f1,
           auc.roc_auc, ap.average_precision
    FROM c, auc, ap
)
SELECT (SELECT model_version FROM active) AS model_version, metric, value
FROM (UNPIVOT (SELECT tn::DOUBLE AS tn, fp::DOUBLE AS fp, fn::DOUBLE AS fn, tp::DOUBLE AS tp, n::DOUBLE AS n,
                      positive_rate, precision, recall, f1, roc_auc, average_precision, brier_score FROM m)
      ON COLUMNS(*) INTO NAME metric VALUE value)
