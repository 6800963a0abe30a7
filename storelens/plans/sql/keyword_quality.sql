sig AS (
  SELECT signal_key, sighting_id, app_id, source, country, category, keyword, collection, chart_rank, discovered_at
  FROM (SELECT *, concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''),
                      coalesce(category, ''), coalesce(keyword, ''), coalesce(collection, ''),
                      CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END)
         AS signal_key FROM sightings)
  QUALIFY row_number() OVER (PARTITION BY signal_key ORDER BY discovered_at, sighting_id) = 1
),
p AS (SELECT DISTINCT keyword, app_id FROM sig WHERE source = 'search' AND keyword IS NOT NULL),
k AS (
  SELECT p.keyword, count(*) AS n_apps, quantile_cont(l.min_installs, 0.5) AS median_installs, avg(l.score) AS avg_score
  FROM p JOIN store_listings l ON p.app_id = l.app_id GROUP BY p.keyword
),
q AS (SELECT *, log10(median_installs + 1) * avg_score AS quality FROM k)
SELECT *, CAST(row_number() OVER (ORDER BY quality DESC NULLS LAST, keyword) AS INTEGER) AS rank FROM q
