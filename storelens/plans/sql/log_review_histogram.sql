x AS (SELECT log10(reviews) AS v FROM archive_catalog WHERE reviews > 0),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 60.0 AS w FROM x),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / w) AS BIGINT) + 1, 60) END AS bin FROM x, b
),
grid AS (SELECT b.*, unnest(range(1, 61)) AS bin FROM b)
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS bin_lo, lo + bin * w AS bin_hi,
       (SELECT count(*) FROM binned y WHERE y.bin = g.bin) AS n
FROM grid g
