WITH per_text AS (
    SELECT model_version, features, COUNT(*) AS c,
           COUNT(DISTINCT persistence_probability) AS dp, COUNT(DISTINCT risk_category) AS dt
    FROM prediction_log GROUP BY model_version, features
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY c DESC, features ASC) AS rn FROM per_text
)
SELECT model_version, c AS count, dp AS distinct_probabilities, dt AS distinct_tiers FROM ranked WHERE rn = 1
