sig AS (
  SELECT signal_key, sighting_id, app_id, source, country, category, keyword, collection, chart_rank, discovered_at
  FROM (SELECT *, concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''),
                      coalesce(category, ''), coalesce(keyword, ''), coalesce(collection, ''),
                      CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END)
         AS signal_key FROM sightings)
  QUALIFY row_number() OVER (PARTITION BY signal_key ORDER BY discovered_at, sighting_id) = 1
),
k AS (
  SELECT keyword, count(DISTINCT app_id) AS n_apps, avg(chart_rank) AS avg_rank FROM sig
  WHERE source = 'search' AND keyword IS NOT NULL GROUP BY keyword
),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY n_apps DESC, keyword) AS INTEGER) AS rank FROM k QUALIFY rank <= 25)
SELECT keyword, n_apps, avg_rank, rank, row_number() OVER (ORDER BY n_apps ASC, keyword) <= 5 AS quiet FROM t
