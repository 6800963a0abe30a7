a AS (
  SELECT 'all' AS list, CAST(row_number() OVER (ORDER BY min_installs DESC NULLS LAST, ratings DESC NULLS LAST, app_id) AS INTEGER) AS rank,
         app_id, title, genre, developer, min_installs, ratings, score
  FROM store_listings QUALIFY rank <= 25
),
m AS (
  SELECT 'major' AS list, CAST(row_number() OVER (ORDER BY min_installs DESC NULLS LAST, ratings DESC NULLS LAST, app_id) AS INTEGER) AS rank,
         app_id, title, genre, developer, min_installs, ratings, score
  FROM major_substring WHERE snapshot = 'snapshot' AND is_major AND min_installs >= 50000000
  QUALIFY rank <= 15
)
SELECT * FROM a UNION ALL SELECT * FROM m
