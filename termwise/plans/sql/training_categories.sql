SELECT 'program' AS feature, program AS category, COUNT(*) AS n FROM train WHERE program IS NOT NULL GROUP BY program
UNION ALL
SELECT 'entry_type', entry_type, COUNT(*) FROM train WHERE entry_type IS NOT NULL GROUP BY entry_type
