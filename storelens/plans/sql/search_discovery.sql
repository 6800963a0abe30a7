ex AS (
  SELECT search_id, country, keyword, fetched_at, unnest(hits[1:50]) AS app_id,
         generate_subscripts(hits[1:50], 1) AS pos
  FROM landed_searches
)
SELECT search_id, app_id, country, keyword, CAST(pos AS INTEGER) AS chart_rank, fetched_at AS discovered_at
FROM ex
WHERE app_id IS NOT NULL AND regexp_full_match(app_id, '[A-Za-z][A-Za-z0-9_]*(\.[A-Za-z][A-Za-z0-9_]*)+')
