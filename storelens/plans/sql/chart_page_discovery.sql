p1ok AS (SELECT DISTINCT fetch_id FROM landed_pages WHERE page_no = 1 AND html IS NOT NULL),
pages AS (
  SELECT *, regexp_extract_all(html, '(?:/store/apps/details\?id=|\\u003d)([A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)+)', 1) AS ids
  FROM landed_pages
  WHERE page_no IN (1, 2) AND html IS NOT NULL AND fetch_id IN (SELECT fetch_id FROM p1ok)
),
found AS (
  SELECT fetch_id, page_no, country, category, collection, fetched_at,
         unnest(ids) AS app_id, generate_subscripts(ids, 1) AS pos
  FROM pages
),
valid AS (
  SELECT * FROM found WHERE regexp_full_match(app_id, '[A-Za-z][A-Za-z0-9_]*(\.[A-Za-z][A-Za-z0-9_]*)+')
),
firsts AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY fetch_id, app_id ORDER BY page_no, pos) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY page_no, pos) AS r FROM firsts
)
SELECT fetch_id, app_id, country, category, collection, CAST(r AS INTEGER) AS chart_rank,
       fetched_at AS discovered_at
FROM ranked WHERE r <= 200
