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
m AS (SELECT quantile_cont(mean_installs, 0.5) AS m FROM cq),
u AS (SELECT trim(genre) AS genre, mean_score FROM cq, m WHERE mean_installs >= m AND mean_score < 3.8),
h AS (SELECT trim(genre) AS genre, rank, mean_installs FROM hot_ranked WHERE rank <= 20)
SELECT h.genre, h.rank AS hot_rank, h.mean_installs AS mean_installs_snapshot, u.mean_score AS mean_score_archive
FROM h JOIN u USING (genre)
QUALIFY row_number() OVER (PARTITION BY h.genre ORDER BY h.rank) = 1
