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
),
gaps AS (
  SELECT task_key FROM keyed WHERE task_key NOT IN (SELECT task_key FROM latest WHERE status = 'done')
),
fetches AS (
  SELECT fetch_id, any_value(country) AS country, any_value(category) AS category,
         any_value(collection) AS collection, max(fetched_at) AS latest_at
  FROM landed_pages GROUP BY fetch_id
),
used_fetches AS (
  SELECT fetch_id FROM (
    SELECT *, concat_ws('|', 'chart_page', coalesce(country, ''), coalesce(category, ''), '', coalesce(collection, '')) AS tk
    FROM fetches)
  WHERE tk IN (SELECT task_key FROM gaps)
  QUALIFY row_number() OVER (PARTITION BY tk ORDER BY latest_at DESC, fetch_id DESC) = 1
),
used_searches AS (
  SELECT * FROM (
    SELECT *, concat_ws('|', 'search', coalesce(country, ''), '', coalesce(keyword, ''), '') AS tk FROM landed_searches)
  WHERE tk IN (SELECT task_key FROM gaps)
  QUALIFY row_number() OVER (PARTITION BY tk ORDER BY fetched_at DESC, search_id DESC) = 1
),
p1ok AS (
  SELECT DISTINCT fetch_id FROM landed_pages
  WHERE page_no = 1 AND html IS NOT NULL AND fetch_id IN (SELECT fetch_id FROM used_fetches)
),
pages AS (
  SELECT *, regexp_extract_all(html, '(?:/store/apps/details\?id=|\\u003d)([A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)+)', 1) AS ids
  FROM landed_pages WHERE page_no IN (1, 2) AND html IS NOT NULL AND fetch_id IN (SELECT fetch_id FROM p1ok)
),
found AS (
  SELECT fetch_id, page_no, country, category, collection, fetched_at, unnest(ids) AS app_id,
         generate_subscripts(ids, 1) AS pos
  FROM pages
),
valid AS (SELECT * FROM found WHERE regexp_full_match(app_id, '[A-Za-z][A-Za-z0-9_]*(\.[A-Za-z][A-Za-z0-9_]*)+')),
firsts AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY fetch_id, app_id ORDER BY page_no, pos) = 1),
chart AS (
  SELECT app_id, 'chart_page' AS source, country, category, CAST(NULL AS VARCHAR) AS keyword, collection,
         CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY page_no, pos) AS INTEGER) AS chart_rank,
         fetched_at AS discovered_at
  FROM firsts QUALIFY chart_rank <= 200
),
hits AS (
  SELECT country, keyword, fetched_at, unnest(hits[1:50]) AS app_id, generate_subscripts(hits[1:50], 1) AS pos
  FROM used_searches
),
search AS (
  SELECT app_id, 'search' AS source, country, CAST(NULL AS VARCHAR) AS category, keyword,
         CAST(NULL AS VARCHAR) AS collection, CAST(pos AS INTEGER) AS chart_rank, fetched_at AS discovered_at
  FROM hits WHERE app_id IS NOT NULL AND regexp_full_match(app_id, '[A-Za-z][A-Za-z0-9_]*(\.[A-Za-z][A-Za-z0-9_]*)+')
),
run AS (SELECT * FROM chart UNION ALL SELECT * FROM search),
keyed_run AS (
  SELECT concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''), coalesce(category, ''),
                   coalesce(keyword, ''), coalesce(collection, ''),
                   CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END) AS signal_key, *
  FROM run
),
existing AS (
  SELECT concat_ws('|', coalesce(app_id, ''), coalesce(source, ''), coalesce(country, ''), coalesce(category, ''),
                   coalesce(keyword, ''), coalesce(collection, ''),
                   CASE WHEN chart_rank IS NULL OR chart_rank = 0 THEN '' ELSE CAST(chart_rank AS VARCHAR) END) AS signal_key
  FROM sightings
)
SELECT signal_key, app_id, source, country, category, keyword, collection, chart_rank, discovered_at
FROM keyed_run
WHERE signal_key NOT IN (SELECT signal_key FROM existing)
QUALIFY row_number() OVER (PARTITION BY signal_key ORDER BY discovered_at) = 1
