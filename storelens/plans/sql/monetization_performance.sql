m AS (
  SELECT CASE WHEN free IS NULL THEN NULL WHEN NOT free THEN 'Paid Premium'
              WHEN coalesce(ad_supported, false) AND coalesce(offers_iap, false) THEN 'Hybrid (Ads + IAP)'
              WHEN coalesce(ad_supported, false) THEN 'Ad-Supported Only'
              WHEN coalesce(offers_iap, false) THEN 'IAP Only' ELSE 'Purely Free' END AS model,
         min_installs, score
  FROM archive_catalog
),
p AS (SELECT model, count(*) AS n, avg(min_installs) AS mean_installs, avg(score) AS mean_score
      FROM m WHERE model IS NOT NULL GROUP BY model)
SELECT *, CAST(row_number() OVER (ORDER BY mean_installs DESC NULLS LAST, model) AS INTEGER) AS rank FROM p
