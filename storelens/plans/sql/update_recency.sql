r AS (SELECT updated_at FROM snapshot_catalog WHERE updated_at IS NOT NULL),
d AS (SELECT CAST(floor((epoch_us((SELECT max(updated_at) FROM r)) - epoch_us(updated_at)) / 86400000000.0) AS BIGINT) AS days FROM r),
b AS (
  SELECT * FROM (VALUES ('<1 month', 1, 0, 30), ('1-3 months', 2, 30, 90), ('3-6 months', 3, 90, 180),
                        ('6-12 months', 4, 180, 365), ('1-2 years', 5, 365, 730), ('2+ years', 6, 730, 100000))
         t(band, band_order, lo, hi)
),
c AS (SELECT b.band, b.band_order, (SELECT count(*) FROM d WHERE days > b.lo AND days <= b.hi) AS n FROM b)
SELECT band, CAST(band_order AS INTEGER) AS band_order, n,
       coalesce(100.0 * n / nullif(sum(n) OVER (), 0), 0.0) AS pct,
       CASE WHEN band_order <= 2 THEN 'fresh' WHEN band_order >= 5 THEN 'stale' END AS grp
FROM c
