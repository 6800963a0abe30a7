c AS (
  SELECT * FROM archive_catalog
  WHERE genre IS NOT NULL AND score IS NOT NULL AND min_installs IS NOT NULL AND title IS NOT NULL
    AND score > 0 AND min_installs > 0 AND min_installs >= 100000 AND score < 3.5
),
g AS (SELECT genre, count(*) AS n, avg(score) AS mean_score, CAST(sum(min_installs) AS BIGINT) AS total_installs FROM c GROUP BY genre)
SELECT *, CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS rank FROM g QUALIFY rank <= 15
