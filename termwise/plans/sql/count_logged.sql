SELECT COUNT(*) AS rows FROM prediction_log
