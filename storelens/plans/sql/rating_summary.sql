SELECT count(*) AS n_rated, avg(score) AS mean_score, quantile_cont(score, 0.5) AS median_score,
       100.0 * avg(CAST(score >= 4.0 AS DOUBLE)) AS pct_4_plus, 100.0 * avg(CAST(score < 3.0 AS DOUBLE)) AS pct_below_3
FROM archive_catalog WHERE score > 0
