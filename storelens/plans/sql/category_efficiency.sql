SELECT genre, count(*) AS app_count, avg(min_installs) AS mean_installs
FROM archive_catalog WHERE genre IS NOT NULL GROUP BY genre
