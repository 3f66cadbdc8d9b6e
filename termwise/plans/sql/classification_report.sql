WITH c AS (
    SELECT COUNT(*) FILTER (WHERE persisted_next_term = 0 AND persistence_probability < 0.5) AS tn,
           COUNT(*) FILTER (WHERE persisted_next_term = 0 AND persistence_probability >= 0.5) AS fp,
           COUNT(*) FILTER (WHERE persisted_next_term = 1 AND persistence_probability < 0.5) AS fn,
           COUNT(*) FILTER (WHERE persisted_next_term = 1 AND persistence_probability >= 0.5) AS tp
    FROM test
),
cls AS (
    SELECT 'did_not_persist' AS class_name, COALESCE(tn::DOUBLE / NULLIF(tn + fn, 0), 0) AS precision,
           COALESCE(tn::DOUBLE / NULLIF(tn + fp, 0), 0) AS recall, tn + fp AS support FROM c
    UNION ALL
    SELECT 'persisted', COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0), COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0), tp + fn FROM c
),
cls_f AS (
    SELECT *, COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1 FROM cls
),
total AS (SELECT tn + fp + fn + tp AS n, (tp + tn)::DOUBLE / NULLIF(tn + fp + fn + tp, 0) AS acc FROM c)
SELECT class_name, precision, recall, f1, support FROM cls_f
UNION ALL
SELECT 'accuracy', acc, acc, acc, n FROM total
UNION ALL
SELECT 'macro_avg', AVG(precision), AVG(recall), AVG(f1), (SELECT n FROM total) FROM cls_f
UNION ALL
SELECT 'weighted_avg', SUM(precision * support) / SUM(support), SUM(recall * support) / SUM(support),
       SUM(f1 * support) / SUM(support), (SELECT n FROM total) FROM cls_f
