latest AS (
  SELECT status FROM task_attempts
  QUALIFY row_number() OVER (
    PARTITION BY concat_ws('|', coalesce(source, ''), coalesce(country, ''), coalesce(category, ''),
                           coalesce(keyword, ''), coalesce(collection, ''))
    ORDER BY completed_at DESC, attempt_id DESC) = 1
)
SELECT 'crawl_queue' AS table_name, status, count(*) AS n FROM crawl_queue GROUP BY status
UNION ALL
SELECT 'tasks', status, count(*) FROM latest GROUP BY status
