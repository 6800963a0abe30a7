g AS (
  SELECT genre, count(*) AS n_rated, avg(score) AS avg_score FROM archive_catalog
  WHERE genre IS NOT NULL AND score > 0 GROUP BY genre HAVING count(*) >= 100
)
SELECT genre, n_rated, avg_score, avg(avg_score) OVER () AS overall FROM g
