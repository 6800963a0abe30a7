countries AS (SELECT unnest(['us', 'in', 'br', 'id', 'mx', 'gb', 'de', 'jp', 'kr', 'ph']) AS country),
categories AS (
  SELECT unnest(['SOCIAL', 'FINANCE', 'TOOLS', 'GAME', 'ENTERTAINMENT', 'SHOPPING', 'EDUCATION',
                 'HEALTH_AND_FITNESS', 'TRAVEL_AND_LOCAL', 'FOOD_AND_DRINK', 'PRODUCTIVITY',
                 'COMMUNICATION', 'MAPS_AND_NAVIGATION', 'MUSIC_AND_AUDIO', 'PHOTOGRAPHY']) AS category
),
collections AS (SELECT unnest(['topselling_free', 'topselling_paid', 'topgrossing']) AS collection),
global_terms AS (
  SELECT c.country, t.term AS keyword, 1 AS part, t.position AS p1, 0 AS p2, t.term_id AS t1, 0 AS t2
  FROM search_terms t, countries c WHERE t.kind = 'global' AND t.country IS NULL
),
loc AS (
  SELECT t.country, t.term AS keyword, 2 AS part, t.position AS p1, 0 AS p2, t.term_id AS t1, 0 AS t2
  FROM search_terms t WHERE t.kind = 'local' AND t.country IN (SELECT country FROM countries)
),
cores AS (
  SELECT c.country, t.term AS core, t.position AS p1, t.term_id AS t1
  FROM search_terms t, countries c WHERE t.kind = 'core' AND t.country IS NULL
  UNION ALL
  SELECT t.country, t.term, t.position, t.term_id
  FROM search_terms t WHERE t.kind = 'core' AND t.country IN (SELECT country FROM countries)
),
own AS (
  SELECT country, term AS modifier, position AS p2, term_id AS t2
  FROM search_terms WHERE kind = 'modifier' AND country IS NOT NULL
),
mods AS (
  SELECT * FROM own
  UNION ALL
  SELECT c.country, t.term, t.position, t.term_id FROM search_terms t, countries c
  WHERE t.kind = 'modifier' AND t.country IS NULL AND c.country NOT IN (SELECT country FROM own)
),
combos AS (
  SELECT c.country, c.core || ' ' || m.modifier AS keyword FROM cores c JOIN mods m USING (country)
),
keywords AS (
  SELECT DISTINCT country, keyword FROM (SELECT country, keyword FROM global_terms UNION ALL
                                        SELECT country, keyword FROM loc UNION ALL SELECT * FROM combos)
),
grid AS (
  SELECT 'chart_page' AS source, c.country, g.category, CAST(NULL AS VARCHAR) AS keyword, l.collection
  FROM countries c, categories g, collections l
  UNION ALL
  SELECT 'search', country, NULL, keyword, NULL FROM keywords
),
keyed AS (
  SELECT concat_ws('|', coalesce(source, ''), coalesce(country, ''), coalesce(category, ''),
                   coalesce(keyword, ''), coalesce(collection, '')) AS task_key, *
  FROM grid
),
latest AS (
  SELECT concat_ws('|', coalesce(source, ''), coalesce(country, ''), coalesce(category, ''),
                   coalesce(keyword, ''), coalesce(collection, '')) AS task_key, status
  FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY task_key ORDER BY completed_at DESC, attempt_id DESC) = 1
)
SELECT task_key, source, country, category, keyword, collection FROM keyed
WHERE task_key NOT IN (SELECT task_key FROM latest WHERE status = 'done')
