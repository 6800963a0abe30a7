sig AS (
  SELECT signal_key, sighting_id, app_id, source, country, category, keyword, collection, chart_rank, discovered_at
  FROM (SELECT *, concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''),
                      coalesce(category, ''), coalesce(keyword, ''), coalesce(collection, ''),
                      CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END)
         AS signal_key FROM sightings)
  QUALIFY row_number() OVER (PARTITION BY signal_key ORDER BY discovered_at, sighting_id) = 1
),
long AS (
  SELECT 'keyword' AS dimension, keyword AS value FROM sig UNION ALL SELECT 'source', source FROM sig
  UNION ALL SELECT 'category', category FROM sig UNION ALL SELECT 'country', country FROM sig
),
c AS (SELECT dimension, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value) AS INTEGER) AS rank FROM c)
SELECT * FROM r
WHERE (dimension = 'keyword' AND rank <= 30) OR dimension = 'source' OR (dimension IN ('category', 'country') AND rank <= 20)
