WITH th(threshold) AS (VALUES (0.3), (0.4), (0.5), (0.6), (0.7)),
c AS (
    SELECT th.threshold::DOUBLE AS threshold,
           COUNT(*) FILTER (WHERE persisted_next_term = 0 AND persistence_probability < th.threshold) AS tn,
           COUNT(*) FILTER (WHERE persisted_next_term = 0 AND persistence_probability >= th.threshold) AS fp,
           COUNT(*) FILTER (WHERE persisted_next_term = 1 AND persistence_probability < th.threshold) AS fn,
           COUNT(*) FILTER (WHERE persisted_next_term = 1 AND persistence_probability >= th.threshold) AS tp
    FROM th, test
    GROUP BY th.threshold
)
SELECT threshold, tn, fp, fn, tp,
       COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision,
       COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS recall,
       COALESCE(2.0 * tp / NULLIF(2 * tp + fp + fn, 0), 0) AS f1
FROM c
