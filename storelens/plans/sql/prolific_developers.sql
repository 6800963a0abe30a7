p AS (
  SELECT developer, count(*) AS app_count, avg(score) AS avg_score, avg(min_installs) AS mean_installs,
         CAST(sum(reviews) AS BIGINT) AS total_reviews
  FROM archive_catalog WHERE developer IS NOT NULL GROUP BY developer HAVING count(*) >= 50
)
SELECT *, avg_score < 3.0 AS below_3, CAST(row_number() OVER (ORDER BY app_count DESC, developer) AS INTEGER) AS rank FROM p
