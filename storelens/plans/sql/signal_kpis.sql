sig AS (
  SELECT signal_key, sighting_id, app_id, source, country, category, keyword, collection, chart_rank, discovered_at
  FROM (SELECT *, concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''),
                      coalesce(category, ''), coalesce(keyword, ''), coalesce(collection, ''),
                      CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END)
         AS signal_key FROM sightings)
  QUALIFY row_number() OVER (PARTITION BY signal_key ORDER BY discovered_at, sighting_id) = 1
),
t AS (SELECT keyword FROM sig WHERE keyword IS NOT NULL GROUP BY keyword ORDER BY count(*) DESC, keyword LIMIT 1)
SELECT count(*) AS n_rows, count(DISTINCT app_id) AS n_apps, count(DISTINCT keyword) AS n_keywords,
       count(DISTINCT country) AS n_countries, count(DISTINCT source) AS n_sources,
       coalesce((SELECT keyword FROM t), 'N/A') AS top_keyword
FROM sig
