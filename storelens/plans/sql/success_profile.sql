SELECT count(*) AS n, 100.0 * avg(CAST(free AS DOUBLE)) AS pct_free,
       quantile_cont(CASE WHEN score > 0 THEN score END, 0.5) AS median_score,
       quantile_cont(reviews, 0.5) AS median_reviews, quantile_cont(2024 - released_year, 0.5) AS median_age,
       quantile_cont(n_screenshots, 0.5) AS median_screenshots
FROM archive_catalog WHERE min_installs >= 10000000
