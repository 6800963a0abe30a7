base AS (
  SELECT * FROM major_substring
  WHERE snapshot = 'archive' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs > 0
),
cands AS (
  SELECT *, log10(min_installs + 1) * (4 - score) AS value FROM base
  WHERE min_installs >= 100000 AND score > 1 AND score < 3.5
),
aged AS (
  SELECT *, least(greatest(floor((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(updated_at)) / 86400000000.0) / 30.0, 0), 60) AS months
  FROM base WHERE updated_at IS NOT NULL
),
stale AS (
  SELECT *, log10(min_installs + 1) * months AS value FROM aged
  WHERE min_installs >= 500000 AND months >= 24 AND score >= 3
),
t AS (
  SELECT 1 AS list, row_number() OVER (ORDER BY value DESC, app_id, title) AS rank, title, app_id, genre,
         min_installs, score, reviews, 'High installs + poor rating' AS reason
  FROM cands QUALIFY rank <= 40
),
s AS (
  SELECT 2 AS list, row_number() OVER (ORDER BY value DESC, app_id, title) AS rank, title, app_id, genre,
         min_installs, score, CAST(NULL AS BIGINT) AS reviews, 'Abandoned (2+ years no update)' AS reason
  FROM stale QUALIFY rank <= 20
),
u AS (SELECT * FROM t UNION ALL SELECT * FROM s),
f AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY title ORDER BY list, rank) = 1)
SELECT CAST(row_number() OVER (ORDER BY list, rank) AS INTEGER) AS position, title, app_id, genre, min_installs,
       score, reviews, reason
FROM f QUALIFY position <= 30
