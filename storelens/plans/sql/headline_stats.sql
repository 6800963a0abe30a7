SELECT snapshot, count(*) AS n_apps, count(DISTINCT developer_id) AS n_developers,
       count(DISTINCT genre) AS n_genres, avg(CAST(free AS DOUBLE)) AS pct_free,
       avg(CAST(contains_ads AS DOUBLE)) AS pct_ads, avg(CAST(offers_iap AS DOUBLE)) AS pct_iap,
       avg(score) AS avg_score, quantile_cont(score, 0.5) AS median_score,
       quantile_cont(min_installs, 0.5) AS median_installs, CAST(sum(min_installs) AS BIGINT) AS total_installs,
       min(released_year) AS min_year, max(released_year) AS max_year
FROM catalog GROUP BY snapshot
