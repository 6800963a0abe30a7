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
x AS (SELECT 1)
SELECT CAST(row_number() OVER (ORDER BY value DESC, app_id, title) AS INTEGER) AS rank, app_id, title, genre,
       min_installs, score, value
FROM proven QUALIFY rank <= 30
