long AS (
  SELECT 'iap_min_price' AS measure, iap_min_price AS v FROM archive_catalog WHERE offers_iap = true
  UNION ALL SELECT 'iap_max_price', iap_max_price FROM archive_catalog WHERE offers_iap = true
),
r AS (SELECT * FROM long WHERE v > 0),
q AS (
  SELECT measure, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3, 100.0 * avg(CAST(v > 99.99 AS DOUBLE)) AS pct_above_9999
  FROM r GROUP BY measure
)
SELECT q.measure, q.n, q.q1, q.median, q.q3,
       (SELECT min(v) FROM r WHERE r.measure = q.measure AND v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       (SELECT max(v) FROM r WHERE r.measure = q.measure AND v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
       q.pct_above_9999
FROM q
