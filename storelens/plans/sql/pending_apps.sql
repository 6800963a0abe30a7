SELECT app_id, status, source_count, first_discovered_at,
       row_number() OVER (ORDER BY source_count DESC, first_discovered_at ASC NULLS LAST, app_id) AS position
FROM crawl_queue WHERE status IN ('pending', 'failed')
