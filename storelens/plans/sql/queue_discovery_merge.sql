b AS (
  SELECT app_id, count(*) AS n, min(discovered_at) AS f, max(discovered_at) AS l FROM sightings GROUP BY app_id
)
SELECT coalesce(q.app_id, b.app_id) AS app_id,
       CASE WHEN q.app_id IS NOT NULL THEN q.status ELSE 'pending' END AS status,
       q.min_installs,
       CAST(CASE WHEN q.app_id IS NOT NULL THEN q.source_count + coalesce(b.n, 0) ELSE b.n END AS INTEGER)
         AS source_count,
       CASE WHEN q.app_id IS NOT NULL THEN q.first_discovered_at ELSE b.f END AS first_discovered_at,
       CASE WHEN q.app_id IS NULL THEN b.l WHEN b.l IS NULL THEN q.last_discovered_at
            ELSE greatest(q.last_discovered_at, b.l) END AS last_discovered_at,
       q.processed_at, q.last_error
FROM crawl_queue q FULL OUTER JOIN b ON q.app_id = b.app_id
