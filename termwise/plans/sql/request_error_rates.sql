SELECT client_id, CAST(received_at AS DATE) AS day, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE len(errors) > 0) AS invalid,
       COUNT(*) FILTER (WHERE len(errors) > 0)::DOUBLE / COUNT(*) AS invalid_share,
       COUNT(*) FILTER (WHERE received_at > sent_at + INTERVAL 1 HOUR) AS late
FROM checked
GROUP BY client_id, CAST(received_at AS DATE)
