best AS (
  SELECT country, category, collection, CAST(date_trunc('week', discovered_at) AS DATE) AS week, app_id, min(chart_rank) AS best_rank
  FROM sightings WHERE source = 'chart_page' AND chart_rank >= 1
  GROUP BY ALL
)
SELECT b.country, b.category, b.collection, b.week, b.app_id, b.best_rank, p.best_rank AS previous_rank,
       CASE WHEN NOT EXISTS (SELECT 1 FROM best e WHERE e.app_id = b.app_id AND e.week < b.week
                             AND e.country IS NOT DISTINCT FROM b.country AND e.category IS NOT DISTINCT FROM b.category
                             AND e.collection IS NOT DISTINCT FROM b.collection) THEN 'new'
            WHEN p.best_rank IS NULL THEN 'back' WHEN b.best_rank < p.best_rank THEN 'up'
            WHEN b.best_rank > p.best_rank THEN 'down' ELSE 'same' END AS movement
FROM best b LEFT JOIN best p
  ON p.app_id = b.app_id AND p.week = b.week - 7 AND p.country IS NOT DISTINCT FROM b.country
 AND p.category IS NOT DISTINCT FROM b.category AND p.collection IS NOT DISTINCT FROM b.collection
