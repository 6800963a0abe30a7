paid AS (SELECT snapshot, price FROM catalog WHERE free = false AND price > 0 AND price < 100),
b AS (SELECT snapshot, min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 40.0 AS w,
             quantile_cont(price, 0.5) AS median_price FROM paid GROUP BY snapshot),
binned AS (
  SELECT p.snapshot, CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((p.price - b.lo) / b.w) AS BIGINT) + 1, 40) END AS bin
  FROM paid p JOIN b USING (snapshot)
),
grid AS (SELECT b.*, unnest(range(1, 41)) AS bin FROM b)
SELECT g.snapshot, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
       (SELECT count(*) FROM binned x WHERE x.snapshot = g.snapshot AND x.bin = g.bin) AS n, g.median_price
FROM grid g
