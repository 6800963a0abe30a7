k AS (
  SELECT *, concat_ws('|', coalesce(source, ''), coalesce(country, ''), coalesce(category, ''),
                      coalesce(keyword, ''), coalesce(collection, '')) AS task_key
  FROM task_attempts
)
SELECT task_key, source, country, category, keyword, collection, status, app_count,
       left(last_error, 1000) AS last_error, completed_at
FROM k
QUALIFY row_number() OVER (PARTITION BY task_key ORDER BY completed_at DESC, attempt_id DESC) = 1
