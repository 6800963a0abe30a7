r AS (SELECT * FROM snapshot_catalog WHERE updated_at IS NOT NULL),
d AS (
  SELECT genre, CAST(floor((epoch_us((SELECT max(updated_at) FROM r)) - epoch_us(updated_at)) / 86400000000.0) AS BIGINT) AS days
  FROM r
)
SELECT genre, count(*) AS n, quantile_cont(days, 0.5) AS median_days,
       100.0 * avg(CAST(days <= 30 AS DOUBLE)) AS pct_within_30,
       100.0 * avg(CAST(days <= 90 AS DOUBLE)) AS pct_within_90,
       100.0 * avg(CAST(days <= 365 AS DOUBLE)) AS pct_within_365
FROM d WHERE genre IS NOT NULL GROUP BY genre
