hot AS (
  SELECT genre, count(*) AS n, avg(score) AS mean_score, avg(min_installs) AS mean_installs,
         CAST(sum(min_installs) AS BIGINT) AS total_installs, avg(reviews) AS mean_reviews
  FROM major_substring
  WHERE snapshot = 'snapshot' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND score > 0 AND min_installs >= 1000
  GROUP BY genre HAVING count(*) >= 5
),
hot_ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY mean_installs DESC NULLS LAST, genre) AS INTEGER) AS rank FROM hot),
x AS (SELECT 1)
SELECT * FROM hot_ranked
