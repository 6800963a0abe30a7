SELECT snapshot, count(*) AS n, quantile_cont(price, 0.5) AS median_price, avg(price) AS mean_price
FROM catalog WHERE free = false AND price > 0 AND price < 100 GROUP BY snapshot
