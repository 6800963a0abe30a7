m AS (
  SELECT CASE WHEN free IS NULL THEN NULL WHEN NOT free THEN 'Paid Premium'
              WHEN coalesce(ad_supported, false) AND coalesce(offers_iap, false) THEN 'Hybrid (Ads + IAP)'
              WHEN coalesce(ad_supported, false) THEN 'Ad-Supported Only'
              WHEN coalesce(offers_iap, false) THEN 'IAP Only' ELSE 'Purely Free' END AS model,
         CASE WHEN min_installs < 0 THEN NULL WHEN min_installs < 1000 THEN '<1K' WHEN min_installs < 10000 THEN '1K-10K'
              WHEN min_installs < 100000 THEN '10K-100K' WHEN min_installs < 1000000 THEN '100K-1M'
              WHEN min_installs < 10000000 THEN '1M-10M' WHEN min_installs < 100000000 THEN '10M-100M'
              WHEN min_installs >= 100000000 THEN '100M+' END AS band
  FROM archive_catalog
),
rows_ AS (SELECT * FROM m WHERE model IS NOT NULL AND band IS NOT NULL),
models AS (SELECT unnest(['Paid Premium', 'Hybrid (Ads + IAP)', 'Ad-Supported Only', 'IAP Only', 'Purely Free']) AS model),
grid AS (SELECT DISTINCT r.band, ms.model FROM rows_ r, models ms),
c AS (SELECT band, model, count(*) AS n FROM rows_ GROUP BY ALL)
SELECT g.band,
       CAST(list_position(['<1K', '1K-10K', '10K-100K', '100K-1M', '1M-10M', '10M-100M', '100M+'], g.band) AS INTEGER) AS band_order,
       g.model, coalesce(c.n, 0) AS n,
       coalesce(100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.band), 0.0) AS pct
FROM grid g LEFT JOIN c USING (band, model)
