cq AS (
  SELECT genre, count(*) AS n, avg(score) AS mean_score, quantile_cont(score, 0.5) AS median_score,
         CAST(sum(min_installs) AS BIGINT) AS total_installs, avg(min_installs) AS mean_installs,
         100.0 * avg(CAST(score < 3 AS DOUBLE)) AS pct_below_3
  FROM major_substring
  WHERE snapshot = 'archive' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND score > 0 AND min_installs >= 1000
  GROUP BY genre HAVING count(*) >= 200
),
x AS (SELECT 1)
SELECT * FROM cq
