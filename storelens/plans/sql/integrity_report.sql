sig AS (
  SELECT *, concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''),
                      coalesce(category, ''), coalesce(keyword, ''), coalesce(collection, ''),
                      CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END)
         AS signal_key
  FROM sightings
)
SELECT 'store_listings' AS table_name, 'duplicate_key' AS check_name,
       count(app_id) - count(DISTINCT app_id) AS violations FROM store_listings
UNION ALL SELECT 'store_listings', 'null_key', count(*) - count(app_id) FROM store_listings
UNION ALL SELECT 'crawl_queue', 'duplicate_key', count(app_id) - count(DISTINCT app_id) FROM crawl_queue
UNION ALL SELECT 'crawl_queue', 'null_key', count(*) - count(app_id) FROM crawl_queue
UNION ALL SELECT 'country_stats', 'duplicate_key',
  count(*) FILTER (WHERE app_id IS NOT NULL AND country IS NOT NULL AND scrape_date IS NOT NULL)
  - count(DISTINCT (app_id, country, scrape_date)) FILTER (WHERE app_id IS NOT NULL AND country IS NOT NULL AND scrape_date IS NOT NULL)
  FROM country_stats
UNION ALL SELECT 'country_stats', 'null_key',
  count(*) FILTER (WHERE app_id IS NULL OR country IS NULL OR scrape_date IS NULL) FROM country_stats
UNION ALL SELECT 'sightings', 'duplicate_key', count(*) - count(DISTINCT signal_key) FROM sig
UNION ALL SELECT 'sightings', 'null_key', 0 FROM (SELECT 1)
UNION ALL SELECT 'sightings', 'orphan', count(*) FROM sightings
  WHERE app_id NOT IN (SELECT app_id FROM crawl_queue WHERE app_id IS NOT NULL)
UNION ALL SELECT 'country_stats', 'orphan', count(*) FROM country_stats
  WHERE app_id NOT IN (SELECT app_id FROM store_listings WHERE app_id IS NOT NULL)
