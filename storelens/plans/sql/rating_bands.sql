bands AS (
  SELECT * FROM (VALUES ('0-1', 1, 0.0, 1.0), ('1-2', 2, 1.0, 2.0), ('2-3', 3, 2.0, 3.0), ('3-3.5', 4, 3.0, 3.5),
                        ('3.5-4', 5, 3.5, 4.0), ('4-4.5', 6, 4.0, 4.5), ('4.5-5', 7, 4.5, 5.0)) t(band, band_order, lo, hi)
)
SELECT band, CAST(band_order AS INTEGER) AS band_order,
       (SELECT count(*) FROM store_listings s WHERE s.score > b.lo AND s.score <= b.hi) AS n
FROM bands b
