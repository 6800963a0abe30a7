base AS (
  SELECT * FROM major_substring
  WHERE snapshot = 'archive' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs > 0
),
proven AS (
  SELECT *, log10(min_installs + 1) * score AS value FROM base
  WHERE free = true AND min_installs >= 1000000 AND score >= 4.2
    AND genre IN ('Tools', 'Utilities', 'Productivity', 'Personalization', 'Finance', 'Health & Fitness',
                  'Lifestyle', 'Weather', 'Travel & Local', 'Food & Drink', 'Shopping', 'Photography')
),
lv AS (
  SELECT *, CASE WHEN genre IN ('Tools', 'Utilities', 'Personalization', 'Weather') THEN 'LOW'
                 WHEN genre IN ('Productivity', 'Finance', 'Photography', 'Health & Fitness') THEN 'MEDIUM'
                 ELSE 'HIGH' END AS level FROM proven
),
levels AS (SELECT * FROM (VALUES ('LOW', 1), ('MEDIUM', 2), ('HIGH', 3)) t(level, level_order)),
a AS (SELECT level, count(*) AS n, avg(min_installs) AS mean_installs, avg(score) AS mean_score FROM lv GROUP BY level)
SELECT levels.level, CAST(levels.level_order AS INTEGER) AS level_order, coalesce(a.n, 0) AS n, a.mean_installs, a.mean_score
FROM levels LEFT JOIN a USING (level)
