seen AS (
  SELECT app_id, scraped_at AS seen_at, -1 AS seq, {'title': title, 'developer_id': developer_id, 'genre': genre, 'price': price, 'version': version} AS v
  FROM store_listings
  UNION ALL
  SELECT app_id, fetched_at, seq, {
    'title': CASE WHEN json_type(payload, '$.title') = 'VARCHAR' THEN payload ->> '$.title' END,
    'developer_id': CASE WHEN json_type(payload, '$.developerId') = 'VARCHAR' THEN payload ->> '$.developerId' END,
    'genre': CASE WHEN json_type(payload, '$.genre') = 'VARCHAR' THEN payload ->> '$.genre' END,
    'price': CASE WHEN json_type(payload, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(payload ->> '$.price' AS DOUBLE) END,
    'version': CASE WHEN json_type(payload, '$.version') = 'VARCHAR' THEN payload ->> '$.version' END}
  FROM detail_payloads WHERE country = 'us' AND payload IS NOT NULL
),
times AS (SELECT app_id, seen_at, arg_max(v, seq) AS v FROM seen GROUP BY ALL),
compared AS (SELECT *, lag(v) OVER w AS p, row_number() OVER w = 1 AS first FROM times WINDOW w AS (PARTITION BY app_id ORDER BY seen_at)),
begun AS (
  SELECT *, CASE WHEN first THEN [] ELSE list_filter([
    CASE WHEN v.title IS DISTINCT FROM p.title THEN 'title' END,
    CASE WHEN v.developer_id IS DISTINCT FROM p.developer_id THEN 'developer_id' END,
    CASE WHEN v.genre IS DISTINCT FROM p.genre THEN 'genre' END,
    CASE WHEN v.price IS DISTINCT FROM p.price THEN 'price' END,
    CASE WHEN v.version IS DISTINCT FROM p.version THEN 'version' END], lambda x: x IS NOT NULL) END AS changed
  FROM compared
)
SELECT app_id, row_number() OVER w AS version_no, v.title AS title, v.developer_id AS developer_id, v.genre AS genre,
       v.price AS price, v.version AS version, seen_at AS valid_from, lead(seen_at) OVER w AS valid_to, changed
FROM begun WHERE first OR len(changed) > 0
WINDOW w AS (PARTITION BY app_id ORDER BY seen_at)
