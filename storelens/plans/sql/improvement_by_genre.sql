base AS (
  SELECT * FROM major_substring
  WHERE snapshot = 'archive' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs > 0
),
cands AS (
  SELECT *, log10(min_installs + 1) * (4 - score) AS value FROM base
  WHERE min_installs >= 100000 AND score > 1 AND score < 3.5
),
g AS (SELECT genre, count(*) AS n, avg(min_installs) AS mean_installs, avg(score) AS mean_score FROM cands GROUP BY genre)
SELECT *, CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS rank FROM g QUALIFY rank <= 15
