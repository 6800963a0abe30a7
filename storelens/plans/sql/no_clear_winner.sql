b AS (
  SELECT genre, count(*) AS n, avg(score) AS mean_score, stddev_samp(score) AS sd_score, max(score) AS max_score,
         quantile_cont(score, 0.75) AS p75_score, avg(min_installs) AS mean_installs
  FROM major_substring
  WHERE snapshot = 'archive' AND NOT is_major AND genre IS NOT NULL AND score IS NOT NULL
    AND min_installs IS NOT NULL AND score > 0 AND min_installs >= 1000
  GROUP BY genre HAVING count(*) >= 100
),
v AS (SELECT *, 0.5 * mean_installs / (SELECT max(mean_installs) FROM b) + 0.5 * (4.5 - p75_score) / 4.5 AS value FROM b)
SELECT *, CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, genre) AS INTEGER) AS rank FROM v QUALIFY rank <= 20
