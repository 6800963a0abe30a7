c AS (
  SELECT CASE WHEN free THEN 'Free' ELSE 'Paid' END AS segment, count(*) AS n,
         avg(min_installs) AS mean_installs, avg(score) AS mean_score
  FROM archive_catalog WHERE free IS NOT NULL GROUP BY 1
)
SELECT segment, n, 100.0 * n / sum(n) OVER () AS share, mean_installs, mean_score FROM c
