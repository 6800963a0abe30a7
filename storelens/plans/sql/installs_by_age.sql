SELECT CAST(2024 - released_year AS INTEGER) AS age, count(*) AS n, avg(min_installs) AS mean_installs
FROM archive_catalog WHERE released_year IS NOT NULL GROUP BY 1
