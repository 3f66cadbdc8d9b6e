WITH long AS (
    UNPIVOT (
        SELECT period,
               term_number::DOUBLE AS term_number, enrollment_intensity_numeric::DOUBLE AS enrollment_intensity_numeric,
               credits_attempted::DOUBLE AS credits_attempted, credits_completed::DOUBLE AS credits_completed,
               credit_completion_rate, cumulative_credits_attempted::DOUBLE AS cumulative_credits_attempted,
               cumulative_credits_completed::DOUBLE AS cumulative_credits_completed, cumulative_credit_completion_rate,
               term_gpa, cumulative_gpa, gpa_change, academic_momentum,
               courses_withdrawn::DOUBLE AS courses_withdrawn, cumulative_withdrawals::DOUBLE AS cumulative_withdrawals,
               courses_repeated::DOUBLE AS courses_repeated, cumulative_repeats::DOUBLE AS cumulative_repeats,
               advising_contact_flag::DOUBLE AS advising_contact_flag, financial_aid_flag::DOUBLE AS financial_aid_flag,
               prior_term_enrolled_flag::DOUBLE AS prior_term_enrolled_flag
        FROM periods
    ) ON COLUMNS(* EXCLUDE (period)) INTO NAME feature VALUE x
),
sizes AS (
    SELECT feature, COUNT(*) FILTER (WHERE period = 'train') AS n, COUNT(*) FILTER (WHERE period = 'test') AS m
    FROM long GROUP BY feature
),
grid AS (SELECT DISTINCT feature, x FROM long),
cdf AS (
    SELECT g.feature, g.x,
           (SELECT COUNT(*) FROM long l WHERE l.feature = g.feature AND l.period = 'train' AND l.x <= g.x) AS c1,
           (SELECT COUNT(*) FROM long l WHERE l.feature = g.feature AND l.period = 'test' AND l.x <= g.x) AS c2
    FROM grid g
),
d AS (
    SELECT c.feature, MAX(abs(c.c1::DOUBLE / s.n - c.c2::DOUBLE / s.m)) AS statistic, s.n, s.m
    FROM cdf c JOIN sizes s USING (feature) GROUP BY c.feature, s.n, s.m
),
z AS (SELECT *, statistic * sqrt(n::DOUBLE * m / (n + m)) AS z FROM d),
series AS (
    SELECT z.feature, SUM(power(-1, k - 1) * exp(-2 * k * k * z.z * z.z)) AS s
    FROM z, range(1, 101) AS r(k) GROUP BY z.feature
)
SELECT z.feature, z.statistic,
       CASE WHEN z.statistic = 0 OR z.z < 0.2 THEN 1.0 ELSE LEAST(GREATEST(2 * s.s, 0.0), 1.0) END AS p_value,
       z.n AS n_train, z.m AS n_test
FROM z JOIN series s USING (feature)
