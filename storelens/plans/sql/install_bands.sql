bands AS (
  SELECT * FROM (VALUES ('seven', '<1K', 1, 0, 1000), ('seven', '1K-10K', 2, 1000, 10000),
                        ('seven', '10K-100K', 3, 10000, 100000), ('seven', '100K-1M', 4, 100000, 1000000),
                        ('seven', '1M-10M', 5, 1000000, 10000000), ('seven', '10M-100M', 6, 10000000, 100000000),
                        ('seven', '100M+', 7, 100000000, 9223372036854775807)) t(scheme, band, band_order, lo, hi)
)
SELECT b.scheme, b.band, CAST(b.band_order AS INTEGER) AS band_order,
       (SELECT count(*) FROM store_listings s WHERE s.min_installs >= b.lo AND s.min_installs < b.hi) AS n
FROM bands b
UNION ALL SELECT 'admission', '>=100K', 1, count(*) FILTER (WHERE min_installs >= 100000) FROM store_listings
UNION ALL SELECT 'admission', '<100K', 2, count(*) FILTER (WHERE min_installs < 100000) FROM store_listings
UNION ALL SELECT 'admission', 'missing', 3, count(*) FILTER (WHERE min_installs IS NULL) FROM store_listings
