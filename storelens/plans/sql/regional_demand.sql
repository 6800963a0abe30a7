j AS (
  SELECT c.app_id, c.country, c.min_installs, s.genre FROM country_stats c
  JOIN store_listings s ON c.app_id = s.app_id WHERE s.genre IS NOT NULL
),
top AS (SELECT genre FROM j GROUP BY genre ORDER BY count(DISTINCT app_id) DESC, genre LIMIT 15),
countries AS (SELECT DISTINCT country FROM j WHERE country IS NOT NULL),
grid AS (SELECT t.genre, c.country FROM top t, countries c),
m AS (SELECT genre, country, quantile_cont(min_installs, 0.5) AS med FROM j GROUP BY ALL)
SELECT g.genre, g.country, coalesce(m.med, 0.0) AS median_installs, log10(coalesce(m.med, 0.0) + 1) AS heat
FROM grid g LEFT JOIN m USING (genre, country)
