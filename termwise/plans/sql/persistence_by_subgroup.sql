SELECT 'age_band' AS attribute, age_band AS value_label, COUNT(*) AS labeled, AVG(persisted_next_term) AS persistence_rate
FROM feature_table WHERE persisted_next_term IS NOT NULL GROUP BY age_band
UNION ALL
SELECT 'gender', gender, COUNT(*), AVG(persisted_next_term)
FROM feature_table WHERE persisted_next_term IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'first_gen_flag', CAST(first_gen_flag AS VARCHAR), COUNT(*), AVG(persisted_next_term)
FROM feature_table WHERE persisted_next_term IS NOT NULL GROUP BY first_gen_flag
UNION ALL
SELECT 'distance_from_campus_band', distance_from_campus_band, COUNT(*), AVG(persisted_next_term)
FROM feature_table WHERE persisted_next_term IS NOT NULL GROUP BY distance_from_campus_band
