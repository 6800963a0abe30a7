t AS (SELECT country FROM country_stats GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)
SELECT count(*) AS n_rows, count(DISTINCT country) AS n_countries, count(DISTINCT app_id) AS n_apps,
       (SELECT country FROM t) AS top_country
FROM country_stats
