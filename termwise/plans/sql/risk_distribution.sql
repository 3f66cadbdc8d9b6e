WITH tiers(risk_category) AS (VALUES ('low'), ('medium'), ('high'))
SELECT t.risk_category, COUNT(c.student_id) AS n, 1.0 - AVG(c.persisted_next_term) AS observed_attrition
FROM tiers t LEFT JOIN cohort c ON c.risk_category = t.risk_category
GROUP BY t.risk_category
