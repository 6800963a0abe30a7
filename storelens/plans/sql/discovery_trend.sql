sig AS (
  SELECT * FROM (SELECT *, concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''),
                      coalesce(category, ''), coalesce(keyword, ''), coalesce(collection, ''),
                      CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END)
         AS signal_key FROM sightings)
  QUALIFY row_number() OVER (PARTITION BY signal_key ORDER BY discovered_at, sighting_id) = 1
),
d AS (SELECT source, CAST(discovered_at AS DATE) AS day, count(*) AS n FROM sig GROUP BY ALL)
SELECT source, day, n,
       sum(n) OVER (PARTITION BY source ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0
         AS rolling_mean
FROM d
