base AS (
  SELECT * FROM major_substring
  WHERE snapshot = 'archive' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND title IS NOT NULL AND score > 0 AND min_installs > 0
),
aged AS (
  SELECT *, least(greatest(floor((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(updated_at)) / 86400000000.0) / 30.0, 0), 60) AS months
  FROM base WHERE updated_at IS NOT NULL
),
stale AS (
  SELECT *, log10(min_installs + 1) * months AS value FROM aged
  WHERE min_installs >= 500000 AND months >= 24 AND score >= 3
),
x AS (SELECT 1)
SELECT CAST(row_number() OVER (ORDER BY value DESC, app_id, title) AS INTEGER) AS rank, app_id, title, genre,
       min_installs, score, months, value
FROM stale QUALIFY rank <= 25
