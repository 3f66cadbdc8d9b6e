WITH everything AS (
    SELECT *, 1.0 / (1.0 + exp(-margin)) AS p_raw FROM scored_all
),
errs AS (
    SELECT MAX(abs(margin_sum - margin)) AS max_error_log_odds, MAX(abs(margin_sum - p_raw)) AS max_error_probability
    FROM everything
)
SELECT max_error_log_odds, max_error_probability,
       CASE WHEN max_error_log_odds <= 1e-6 THEN 'log_odds' WHEN max_error_probability <= 1e-6 THEN 'probability'
            ELSE 'unknown' END AS score_scale
FROM errs
