b AS (
  SELECT * FROM (VALUES ('0-1', 1, 0.0, 1.0), ('1-2', 2, 1.0, 2.0), ('2-5', 3, 2.0, 5.0), ('5-10', 4, 5.0, 10.0),
                        ('10-20', 5, 10.0, 20.0), ('20-50', 6, 20.0, 50.0), ('50+', 7, 50.0, 'inf'::DOUBLE))
         t(bracket, bracket_order, lo, hi)
),
p AS (SELECT price, min_installs FROM archive_catalog WHERE free = false AND price > 0)
SELECT bracket, CAST(bracket_order AS INTEGER) AS bracket_order,
       (SELECT count(*) FROM p WHERE p.price > b.lo AND p.price <= b.hi) AS n,
       (SELECT quantile_cont(min_installs, 0.5) FROM p WHERE p.price > b.lo AND p.price <= b.hi) AS median_installs
FROM b
