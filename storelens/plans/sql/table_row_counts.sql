SELECT 'crawl_queue' AS table_name, count(*) AS row_count FROM crawl_queue
UNION ALL SELECT 'sightings', count(*) FROM sightings
UNION ALL SELECT 'store_listings', count(*) FROM store_listings
UNION ALL SELECT 'country_stats', count(*) FROM country_stats
UNION ALL SELECT 'task_attempts', count(*) FROM task_attempts
