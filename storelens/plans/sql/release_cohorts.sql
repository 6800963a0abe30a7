c AS (
  SELECT released_year, count(*) AS n, avg(score) AS avg_score, avg(CAST(free AS DOUBLE)) AS pct_free,
         avg(CAST(contains_ads AS DOUBLE)) AS pct_ads, avg(CAST(offers_iap AS DOUBLE)) AS pct_iap,
         quantile_cont(min_installs, 0.5) AS median_installs, avg(min_installs) AS mean_installs
  FROM archive_catalog WHERE released_year BETWEEN 2009 AND 2022 GROUP BY released_year
)
SELECT *, row_number() OVER (ORDER BY n DESC, released_year) = 1 AS is_peak FROM c
