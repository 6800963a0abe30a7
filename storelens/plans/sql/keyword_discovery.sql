sig AS (
  SELECT signal_key, sighting_id, app_id, source, country, category, keyword, collection, chart_rank, discovered_at
  FROM (SELECT *, concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''),
                      coalesce(category, ''), coalesce(keyword, ''), coalesce(collection, ''),
                      CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END)
         AS signal_key FROM sightings)
  QUALIFY row_number() OVER (PARTITION BY signal_key ORDER BY discovered_at, sighting_id) = 1
),
j AS (
  SELECT s.keyword, l.min_installs, l.score FROM sig s JOIN store_listings l ON s.app_id = l.app_id
  WHERE s.source = 'search' AND s.keyword IS NOT NULL
),
k AS (
  SELECT keyword, count(*) AS n_rows, quantile_cont(min_installs, 0.5) AS median_installs, avg(score) AS avg_score
  FROM j GROUP BY keyword HAVING count(*) >= 5
)
SELECT *, CAST(row_number() OVER (ORDER BY median_installs DESC NULLS LAST, keyword) AS INTEGER) AS rank
FROM k QUALIFY rank <= 20
