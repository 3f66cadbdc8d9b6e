WITH stats AS (
    SELECT risk_category, COUNT(*) AS n, COUNT(*) FILTER (WHERE persisted_next_term = 0) AS non_persisting
    FROM cohort GROUP BY risk_category
),
valid AS (
    SELECT * FROM intervention_scenarios s
    WHERE participation_rate BETWEEN 0 AND 1 AND relative_risk_reduction BETWEEN 0 AND 1
      AND len(target_tiers) > 0
      AND NOT EXISTS (SELECT 1 FROM unnest(s.target_tiers) AS u(t) WHERE u.t IS NULL OR u.t NOT IN ('low', 'medium', 'high'))
),
targets AS (
    SELECT DISTINCT scenario_id, participation_rate, relative_risk_reduction, unnest(target_tiers) AS risk_category FROM valid
),
tier_rows AS (
    SELECT t.scenario_id, t.risk_category, s.n, s.non_persisting::DECIMAL(38, 12) AS baseline,
           s.non_persisting::DECIMAL(38, 12)
             * (1 - t.participation_rate::DECIMAL(20, 10) * t.relative_risk_reduction::DECIMAL(20, 10)) AS scenario
    FROM targets t JOIN stats s ON s.risk_category = t.risk_category
    WHERE s.n > 0
),
all_rows AS (
    SELECT scenario_id, risk_category, n, baseline, scenario FROM tier_rows
    UNION ALL
    SELECT scenario_id, 'all', SUM(n), SUM(baseline), SUM(scenario) FROM tier_rows GROUP BY scenario_id
)
-- Decimal arithmetic throughout, so an exact half such as 150.225 rounds away from zero.
SELECT scenario_id, risk_category, n,
       round(baseline, 2)::DOUBLE AS baseline_attrition,
       round(scenario, 2)::DOUBLE AS scenario_attrition,
       round(baseline - scenario, 2)::DOUBLE AS students_retained
FROM all_rows
