g AS (SELECT genre FROM store_listings WHERE genre IS NOT NULL GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1),
t AS (SELECT left(title, 40) AS top_title FROM store_listings WHERE min_installs IS NOT NULL
      ORDER BY min_installs DESC, app_id LIMIT 1)
SELECT count(*) AS n_apps, count(DISTINCT genre) AS n_genres, count(DISTINCT developer) AS n_developers,
       avg(score) AS avg_score, count(*) FILTER (WHERE free) AS n_free,
       100.0 * count(*) FILTER (WHERE free) / count(free) AS pct_free,
       count(*) FILTER (WHERE ad_supported) AS n_ad_supported,
       count(*) FILTER (WHERE in_app_purchases) AS n_iap,
       (SELECT genre FROM g) AS top_genre, (SELECT top_title FROM t) AS top_title
FROM store_listings
