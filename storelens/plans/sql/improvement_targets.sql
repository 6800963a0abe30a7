base AS (
  SELECT * FROM major_substring
  WHERE snapshot = 'archive' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs > 0
),
cands AS (
  SELECT *, log10(min_installs + 1) * (4 - score) AS value FROM base
  WHERE min_installs >= 100000 AND score > 1 AND score < 3.5
),
x AS (SELECT 1)
SELECT CAST(row_number() OVER (ORDER BY value DESC, app_id, title) AS INTEGER) AS rank, app_id, title, genre,
       min_installs, score, reviews, value
FROM cands QUALIFY rank <= 30
