SELECT count(*) AS n,
       pow(10, quantile_cont(log10(reviews), 0.5)) AS p50, pow(10, quantile_cont(log10(reviews), 0.75)) AS p75,
       pow(10, quantile_cont(log10(reviews), 0.9)) AS p90, pow(10, quantile_cont(log10(reviews), 0.99)) AS p99,
       quantile_cont(CAST(reviews AS DOUBLE), 0.75) AS raw_p75, quantile_cont(CAST(reviews AS DOUBLE), 0.99) AS raw_p99
FROM archive_catalog WHERE reviews > 0
