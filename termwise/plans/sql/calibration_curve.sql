WITH e AS (
    SELECT quantile_cont(persistence_probability, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM test
),
binned AS (
    SELECT t.*, (SELECT COUNT(*) FROM unnest(e.q) AS u(v) WHERE u.v < t.persistence_probability) AS bin
    FROM test t, e
)
SELECT CAST(bin AS INTEGER) AS bin, COUNT(*) AS n, AVG(persistence_probability) AS mean_predicted,
       AVG(persisted_next_term) AS observed_rate
FROM binned GROUP BY bin
