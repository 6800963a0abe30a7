long AS (
  SELECT 'free' AS split, free AS flag, log10(min_installs + 1) AS x FROM archive_catalog
  UNION ALL SELECT 'ads', ad_supported, log10(min_installs + 1) FROM archive_catalog
  UNION ALL SELECT 'iap', offers_iap, CASE WHEN score > 0 THEN score END FROM archive_catalog
)
SELECT split, CASE WHEN flag THEN 'true' ELSE 'false' END AS segment, count(*) AS n,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
FROM long WHERE flag IS NOT NULL AND x IS NOT NULL GROUP BY 1, 2
