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
keyg AS (SELECT unnest(['Tools', 'Productivity', 'Finance', 'Health & Fitness', 'Photography', 'Shopping']) AS genre),
p AS (SELECT genre, title FROM proven WHERE genre IN (SELECT genre FROM keyg)),
fb AS (
  SELECT genre, title FROM archive_catalog
  WHERE genre IN (SELECT genre FROM keyg) AND genre NOT IN (SELECT genre FROM p)
    AND genre IS NOT NULL AND score IS NOT NULL AND min_installs IS NOT NULL AND title IS NOT NULL
    AND score > 0 AND min_installs > 0 AND min_installs >= 500000 AND score >= 4
),
t AS (SELECT * FROM p UNION ALL SELECT * FROM fb),
w AS (SELECT genre, unnest(regexp_extract_all(lower(title), '[a-z]+')) AS word FROM t WHERE title IS NOT NULL),
c AS (
  SELECT genre, word, count(*) AS n FROM w
  WHERE length(word) > 3 AND word NOT IN ('free', 'with', 'best', 'your', 'from', 'easy', 'lite') GROUP BY ALL
)
SELECT genre, word, n, CAST(row_number() OVER (PARTITION BY genre ORDER BY n DESC, word) AS INTEGER) AS rank
FROM c QUALIFY rank <= 12
