WITH pairs AS (
    SELECT a.term_order,
           SUM(CASE WHEN a.persistence_probability > b.persistence_probability THEN 1.0
                    WHEN a.persistence_probability = b.persistence_probability THEN 0.5 ELSE 0.0 END) / COUNT(*) AS roc_auc
    FROM test a JOIN test b ON a.term_order = b.term_order AND a.persisted_next_term = 1 AND b.persisted_next_term = 0
    GROUP BY a.term_order
)
SELECT t.term_order, COUNT(*) AS n, AVG(t.persisted_next_term) AS positive_rate, p.roc_auc,
       AVG((t.persistence_probability - t.persisted_next_term) ^ 2) AS brier_score
FROM test t LEFT JOIN pairs p ON p.term_order = t.term_order
GROUP BY t.term_order, p.roc_auc
