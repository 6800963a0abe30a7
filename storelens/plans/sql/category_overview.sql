SELECT genre, count(*) AS app_count, avg(min_installs) / 1e6 AS mean_installs_m,
       sum(min_installs) / 1e9 AS total_installs_b, avg(score) AS avg_score,
       100.0 * avg(CAST(free AS DOUBLE)) AS pct_free, 100.0 * avg(CAST(offers_iap AS DOUBLE)) AS pct_iap
FROM archive_catalog WHERE genre IS NOT NULL GROUP BY genre
