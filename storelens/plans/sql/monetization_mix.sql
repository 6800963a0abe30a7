top AS (
  SELECT genre FROM snapshot_catalog WHERE genre IS NOT NULL GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 10
),
m AS (
  SELECT genre, CASE WHEN free IS NULL THEN NULL WHEN NOT free THEN 'Paid Premium'
              WHEN coalesce(contains_ads, false) AND coalesce(offers_iap, false) THEN 'Hybrid (Ads + IAP)'
              WHEN coalesce(contains_ads, false) THEN 'Ad-Supported Only'
              WHEN coalesce(offers_iap, false) THEN 'IAP Only' ELSE 'Purely Free' END AS model
  FROM snapshot_catalog WHERE genre IN (SELECT genre FROM top)
),
models AS (SELECT unnest(['Paid Premium', 'Hybrid (Ads + IAP)', 'Ad-Supported Only', 'IAP Only', 'Purely Free']) AS model),
grid AS (SELECT t.genre, ms.model FROM top t, models ms),
c AS (SELECT genre, model, count(*) AS n FROM m WHERE model IS NOT NULL GROUP BY ALL)
SELECT g.genre, g.model, coalesce(c.n, 0) AS n,
       coalesce(100.0 * coalesce(c.n, 0) / nullif(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.genre), 0), 0.0) AS pct
FROM grid g LEFT JOIN c USING (genre, model)
