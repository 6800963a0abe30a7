b AS (
  SELECT CASE WHEN min_installs < 1000 THEN '<1K' WHEN min_installs < 10000 THEN '1K-10K'
              WHEN min_installs < 100000 THEN '10K-100K' WHEN min_installs < 1000000 THEN '100K-1M'
              WHEN min_installs < 10000000 THEN '1M-10M' WHEN min_installs < 100000000 THEN '10M-100M'
              ELSE '100M+' END AS band, histogram
  FROM archive_catalog WHERE min_installs IS NOT NULL AND min_installs >= 0
),
s AS (
  SELECT band, sum(coalesce(histogram[1], 0)) AS s1, sum(coalesce(histogram[2], 0)) AS s2,
         sum(coalesce(histogram[3], 0)) AS s3, sum(coalesce(histogram[4], 0)) AS s4,
         sum(coalesce(histogram[5], 0)) AS s5
  FROM b GROUP BY band
),
t AS (SELECT *, s1 + s2 + s3 + s4 + s5 AS total FROM s)
SELECT band, CAST(list_position(['<1K', '1K-10K', '10K-100K', '100K-1M', '1M-10M', '10M-100M', '100M+'], band) AS INTEGER)
         AS band_order,
       CASE WHEN total > 0 THEN 100.0 * s1 / total END AS star1, CASE WHEN total > 0 THEN 100.0 * s2 / total END AS star2,
       CASE WHEN total > 0 THEN 100.0 * s3 / total END AS star3, CASE WHEN total > 0 THEN 100.0 * s4 / total END AS star4,
       CASE WHEN total > 0 THEN 100.0 * s5 / total END AS star5
FROM t
