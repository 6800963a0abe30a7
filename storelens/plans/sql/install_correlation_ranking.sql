long AS (
  SELECT 'ratings' AS feature, CAST(ratings AS DOUBLE) AS x, CAST(min_installs AS DOUBLE) AS y FROM archive_catalog
  UNION ALL SELECT 'reviews', reviews, min_installs FROM archive_catalog
  UNION ALL SELECT 'score', score, min_installs FROM archive_catalog
  UNION ALL SELECT 'price', price, min_installs FROM archive_catalog
  UNION ALL SELECT 'iap_min_price', iap_min_price, min_installs FROM archive_catalog
  UNION ALL SELECT 'iap_max_price', iap_max_price, min_installs FROM archive_catalog
  UNION ALL SELECT 'n_screenshots', n_screenshots, min_installs FROM archive_catalog
  UNION ALL SELECT 'released_year', released_year, min_installs FROM archive_catalog
  UNION ALL SELECT 'free', CAST(free AS INTEGER), min_installs FROM archive_catalog
  UNION ALL SELECT 'offers_iap', CAST(offers_iap AS INTEGER), min_installs FROM archive_catalog
  UNION ALL SELECT 'ad_supported', CAST(ad_supported AS INTEGER), min_installs FROM archive_catalog
  UNION ALL SELECT 'contains_ads', CAST(contains_ads AS INTEGER), min_installs FROM archive_catalog
),
r AS (
  SELECT feature, CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
                       ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
  FROM long WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY feature
)
SELECT feature, r, CAST(row_number() OVER (ORDER BY abs(r) DESC, feature) AS INTEGER) AS rank
FROM r WHERE r IS NOT NULL QUALIFY rank <= 8
