cq AS (
  SELECT genre, count(*) AS n, avg(score) AS mean_score, quantile_cont(score, 0.5) AS median_score,
         CAST(sum(min_installs) AS BIGINT) AS total_installs, avg(min_installs) AS mean_installs,
         100.0 * avg(CAST(score < 3 AS DOUBLE)) AS pct_below_3
  FROM major_substring
  WHERE snapshot = 'archive' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND score > 0 AND min_installs >= 1000
  GROUP BY genre HAVING count(*) >= 200
),
hot AS (
  SELECT genre, count(*) AS n, avg(score) AS mean_score, avg(min_installs) AS mean_installs,
         CAST(sum(min_installs) AS BIGINT) AS total_installs, avg(reviews) AS mean_reviews
  FROM major_substring
  WHERE snapshot = 'snapshot' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND score > 0 AND min_installs >= 1000
  GROUP BY genre HAVING count(*) >= 5
),
hot_ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY mean_installs DESC NULLS LAST, genre) AS INTEGER) AS rank FROM hot),
bounds AS (SELECT min(mean_installs) AS lo, max(mean_installs) AS hi FROM cq),
hm AS (SELECT max(mean_installs) AS hmax FROM hot),
r AS (
  SELECT cq.genre,
         CASE WHEN hi = lo THEN 0.0 ELSE (cq.mean_installs - lo) / (hi - lo) END AS demand,
         1 - (cq.mean_score - 1) / 4 AS weakness,
         coalesce(CASE WHEN hmax <> 0 THEN h.mean_installs / hmax END, 0.0) AS momentum
  FROM cq LEFT JOIN hot h ON h.genre = cq.genre, bounds, hm
),
v AS (SELECT *, 0.35 * demand + 0.40 * weakness + 0.25 * momentum AS value FROM r)
SELECT *, CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, genre) AS INTEGER) AS rank FROM v QUALIFY rank <= 20
