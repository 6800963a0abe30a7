x AS (
  SELECT log10(reviews + 1) AS lr, log10(ratings + 1) AS lt, log10(min_installs + 1) AS li FROM archive_catalog
),
r AS (
  SELECT count(*) FILTER (WHERE lr IS NOT NULL AND li IS NOT NULL) AS n_r,
         CASE WHEN stddev_samp(lr) FILTER (WHERE li IS NOT NULL) = 0 OR stddev_samp(li) FILTER (WHERE lr IS NOT NULL) = 0 THEN NULL
              ELSE covar_samp(lr, li) / (stddev_samp(lr) FILTER (WHERE li IS NOT NULL) * stddev_samp(li) FILTER (WHERE lr IS NOT NULL)) END AS r_r,
         count(*) FILTER (WHERE lt IS NOT NULL AND li IS NOT NULL) AS n_t,
         CASE WHEN stddev_samp(lt) FILTER (WHERE li IS NOT NULL) = 0 OR stddev_samp(li) FILTER (WHERE lt IS NOT NULL) = 0 THEN NULL
              ELSE covar_samp(lt, li) / (stddev_samp(lt) FILTER (WHERE li IS NOT NULL) * stddev_samp(li) FILTER (WHERE lt IS NOT NULL)) END AS r_t
  FROM x
)
SELECT 'reviews' AS feature, n_r AS n, r_r AS r FROM r UNION ALL SELECT 'ratings', n_t, r_t FROM r
