WITH c AS (
    SELECT COUNT(*) FILTER (WHERE persisted_next_term = 0) AS n0, COUNT(*) FILTER (WHERE persisted_next_term = 1) AS n1 FROM train
)
SELECT 0 AS label, n0 AS n, (n0 + n1)::DOUBLE / (2 * n0) AS balanced_weight, n0::DOUBLE / n1 AS scale_pos_weight FROM c
UNION ALL
SELECT 1, n1, (n0 + n1)::DOUBLE / (2 * n1), n0::DOUBLE / n1 FROM c
