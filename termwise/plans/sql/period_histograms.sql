WITH span AS (SELECT MIN(term_gpa) AS lo, MAX(term_gpa) AS hi FROM periods),
binned AS (
    SELECT p.period,
           CASE WHEN s.hi = s.lo THEN 1 ELSE LEAST(CAST(floor((p.term_gpa - s.lo) / (s.hi - s.lo) * 30) AS INTEGER) + 1, 30) END AS bin,
           s.lo, s.hi
    FROM periods p, span s
)
SELECT period, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_lo, lo + bin * (hi - lo) / 30 AS bin_hi, COUNT(*) AS count
FROM binned GROUP BY period, bin, lo, hi
