sig AS (
  SELECT signal_key, sighting_id, app_id, source, country, category, keyword, collection, chart_rank, discovered_at
  FROM (SELECT *, concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''),
                      coalesce(category, ''), coalesce(keyword, ''), coalesce(collection, ''),
                      CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END)
         AS signal_key FROM sightings)
  QUALIFY row_number() OVER (PARTITION BY signal_key ORDER BY discovered_at, sighting_id) = 1
),
j AS (SELECT s.country, l.genre FROM sig s JOIN store_listings l ON s.app_id = l.app_id WHERE l.genre IS NOT NULL),
c AS (SELECT country, genre, count(*) AS n FROM j GROUP BY ALL)
SELECT country, genre, n, n / sum(n) OVER (PARTITION BY country) AS country_share,
       sum(n) OVER (PARTITION BY genre) / sum(n) OVER () AS global_share,
       (n / sum(n) OVER (PARTITION BY country)) / (sum(n) OVER (PARTITION BY genre) / sum(n) OVER ()) AS lift,
       (n / sum(n) OVER (PARTITION BY country)) / (sum(n) OVER (PARTITION BY genre) / sum(n) OVER ()) > 1 AS over_index
FROM c
