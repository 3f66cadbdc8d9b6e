WITH span AS (SELECT MIN(risk_probability) AS lo, MAX(risk_probability) AS hi FROM cohort),
binned AS (
    SELECT CASE WHEN s.hi = s.lo THEN 1
                ELSE LEAST(CAST(floor((c.risk_probability - s.lo) / (s.hi - s.lo) * 30) AS INTEGER) + 1, 30) END AS bin,
           s.lo, s.hi
    FROM cohort c, span s
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_lo, lo + bin * (hi - lo) / 30 AS bin_hi, COUNT(*) AS count
FROM binned GROUP BY bin, lo, hi
