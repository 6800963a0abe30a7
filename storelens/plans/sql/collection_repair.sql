queued AS (
  SELECT *, false AS added FROM crawl_queue
  UNION ALL
  SELECT app_id, 'pending', NULL, CAST(count(*) AS INT), min(discovered_at), max(discovered_at), NULL, NULL, true
  FROM sightings WHERE app_id NOT IN (SELECT app_id FROM crawl_queue) GROUP BY app_id
),
checked AS (
  SELECT q.*, l.app_id IS NOT NULL AS stored, l.scraped_at, coalesce(l.min_installs, 0) AS installs,
         CASE WHEN q.status = 'done' AND l.app_id IS NULL THEN 'reopened'
              WHEN q.status = 'pending' AND l.app_id IS NOT NULL AND q.app_id IN (SELECT app_id FROM country_stats)
              THEN 'closed' ELSE 'none' END AS change
  FROM queued AS q LEFT JOIN store_listings AS l ON l.app_id = q.app_id
)
SELECT app_id, CASE change WHEN 'reopened' THEN 'pending' WHEN 'closed' THEN 'done' ELSE status END AS status,
       CASE change WHEN 'closed' THEN installs WHEN 'none' THEN min_installs END AS min_installs,
       source_count, first_discovered_at, last_discovered_at,
       CASE change WHEN 'closed' THEN scraped_at WHEN 'none' THEN processed_at END AS processed_at,
       CASE change WHEN 'none' THEN last_error END AS last_error,
       CASE WHEN added THEN 'added' ELSE change END AS repair
FROM checked
