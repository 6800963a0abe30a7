sig AS (
  SELECT signal_key, sighting_id, app_id, source, country, category, keyword, collection, chart_rank, discovered_at
  FROM (SELECT *, concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''),
                      coalesce(category, ''), coalesce(keyword, ''), coalesce(collection, ''),
                      CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END)
         AS signal_key FROM sightings)
  QUALIFY row_number() OVER (PARTITION BY signal_key ORDER BY discovered_at, sighting_id) = 1
),
x AS (SELECT 1)
SELECT category, count(*) AS n FROM sig WHERE source = 'chart_page' GROUP BY category
