s AS (SELECT * FROM snapshot_catalog WHERE content_rating IS NOT NULL),
r AS (SELECT 'rating' AS level, content_rating, CAST(NULL AS VARCHAR) AS genre, count(*) AS n, avg(score) AS avg_score,
             avg(min_installs) AS mean_installs FROM s GROUP BY content_rating),
g AS (SELECT 'rating_genre' AS level, content_rating, genre, count(*) AS n, avg(score) AS avg_score,
             avg(min_installs) AS mean_installs FROM s WHERE genre IS NOT NULL GROUP BY content_rating, genre),
u AS (SELECT * FROM r UNION ALL SELECT * FROM g)
SELECT u.*, 100.0 * u.n / r.n AS pct_of_rating FROM u JOIN r USING (content_rating)
