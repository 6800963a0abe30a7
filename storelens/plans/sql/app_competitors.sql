shown AS (
  SELECT DISTINCT search_id, unnest(hits[1:50]) AS app_id FROM landed_searches
),
valid AS (
  SELECT * FROM shown WHERE regexp_full_match(app_id, '[A-Za-z][A-Za-z0-9_]*(\.[A-Za-z][A-Za-z0-9_]*)+')
),
own AS (SELECT app_id, count(*) AS lists FROM valid GROUP BY app_id),
pairs AS (
  SELECT a.app_id, b.app_id AS competitor_id, count(*) AS shared
  FROM valid a JOIN valid b ON a.search_id = b.search_id AND a.app_id != b.app_id GROUP BY ALL
),
scored AS (
  SELECT p.app_id, competitor_id, shared, shared / (a.lists + b.lists - shared) AS overlap
  FROM pairs p JOIN own a ON a.app_id = p.app_id JOIN own b ON b.app_id = competitor_id
)
SELECT app_id, competitor_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY overlap DESC, shared DESC, competitor_id) AS INTEGER) AS rank, shared, overlap
FROM scored QUALIFY rank <= 10
