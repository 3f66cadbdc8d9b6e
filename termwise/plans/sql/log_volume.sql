SELECT strftime(logged_at_utc AT TIME ZONE 'UTC', '%Y-%m') AS month, model_version, risk_category,
       COUNT(*) AS count, AVG(persistence_probability) AS mean_probability
FROM prediction_log
GROUP BY 1, 2, 3
