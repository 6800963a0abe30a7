scoped AS (
  SELECT *, 'all' AS scope FROM major_word WHERE genre IS NOT NULL
  UNION ALL
  SELECT *, 'independent' AS scope FROM major_word
  WHERE genre IS NOT NULL AND NOT is_major AND (snapshot <> 'archive' OR developer IS NOT NULL)
),
ranked AS (
  SELECT snapshot, scope, genre, min_installs,
         row_number() OVER (PARTITION BY snapshot, scope, genre ORDER BY min_installs DESC) AS rn
  FROM scoped WHERE min_installs IS NOT NULL
),
top3 AS (
  SELECT snapshot, scope, genre, sum(min_installs) AS top3 FROM ranked WHERE rn <= 3 GROUP BY ALL
),
stats AS (
  SELECT snapshot, scope, genre, count(*) AS app_count,
         quantile_cont(min_installs, 0.5) AS median_installs,
         CAST(sum(min_installs) AS BIGINT) AS total_installs,
         avg(score) AS avg_score,
         avg(CAST(free AS DOUBLE)) AS pct_free,
         avg(CAST(contains_ads AS DOUBLE)) AS pct_ads,
         avg(CAST(offers_iap AS DOUBLE)) AS pct_iap,
         avg(CASE WHEN free = false THEN price END) AS avg_paid_price
  FROM scoped GROUP BY ALL
)
SELECT s.*, coalesce(CAST(t.top3 AS DOUBLE) / nullif(s.total_installs, 0), 0.0) AS cr3_share
FROM stats s LEFT JOIN top3 t USING (snapshot, scope, genre)
