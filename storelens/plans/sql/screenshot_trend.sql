g AS (
  SELECT n_screenshots, count(*) AS n, avg(min_installs) AS mean_installs FROM archive_catalog
  WHERE n_screenshots IS NOT NULL AND min_installs IS NOT NULL GROUP BY 1
),
f AS (
  SELECT count(*) AS k, stddev_samp(n_screenshots) AS sx, stddev_samp(mean_installs) AS sy,
         covar_samp(n_screenshots, mean_installs) AS cxy, var_samp(n_screenshots) AS vx,
         avg(n_screenshots) AS mx, avg(mean_installs) AS my FROM g
),
d AS (SELECT *, k >= 2 AND sx > 0 AND sy > 0 AS ok FROM f)
SELECT n_screenshots, n, mean_installs,
       CASE WHEN ok THEN cxy / vx END AS slope, CASE WHEN ok THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN ok THEN cxy / (sx * sy) END AS r
FROM g, d
