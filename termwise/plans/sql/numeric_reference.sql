WITH q AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS d
    FROM train_long GROUP BY feature
),
edges AS (
    SELECT feature, CASE WHEN len(d) > 2 THEN ['-infinity'::DOUBLE] || d[2:len(d) - 1] || ['infinity'::DOUBLE]
                         ELSE ['-infinity'::DOUBLE, 'infinity'::DOUBLE] END AS e
    FROM q
),
bins AS (
    SELECT feature, i AS bin, e[i] AS lo, e[i + 1] AS hi
    FROM edges, range(1, 12) AS r(i)
    WHERE i < len(e)
),
counted AS (
    SELECT b.feature, b.bin, b.lo, b.hi, COUNT(t.x) AS c
    FROM bins b LEFT JOIN train_long t ON t.feature = b.feature AND t.x >= b.lo AND t.x < b.hi
    GROUP BY b.feature, b.bin, b.lo, b.hi
)
SELECT feature, CAST(bin AS INTEGER) AS bin, lo, hi, c::DOUBLE / SUM(c) OVER (PARTITION BY feature) AS proportion
FROM counted
