scoped AS (
  SELECT *, 'all' AS scope FROM major_word WHERE developer_id IS NOT NULL
  UNION ALL
  SELECT *, 'independent' FROM major_word
  WHERE developer_id IS NOT NULL AND NOT is_major AND (snapshot <> 'archive' OR developer IS NOT NULL)
),
dev AS (
  SELECT snapshot, scope, developer_id, min(developer) AS developer, count(*) AS app_count,
         CAST(CASE WHEN snapshot = 'snapshot' THEN coalesce(sum(min_installs), 0) ELSE sum(min_installs) END AS BIGINT)
           AS total_installs,
         avg(score) AS avg_score
  FROM scoped GROUP BY snapshot, scope, developer_id
),
d AS (
  SELECT dev.*, coalesce(regexp_matches(lower(dev.developer),
           '(^|[^\p{L}\p{N}_])(' || r.alternation || ')($|[^\p{L}\p{N}_])'), false) AS giant
  FROM dev, publisher_regex r
  WHERE snapshot = 'snapshot' AND scope = 'all' AND avg_score > 0 AND total_installs > 0
),
s AS (SELECT *, CASE WHEN giant THEN 'giant' WHEN app_count > 1 THEN 'multi_app' ELSE 'solo' END AS segment FROM d)
SELECT developer_id, developer, segment, app_count, total_installs, avg_score,
       CAST(row_number() OVER (PARTITION BY segment ORDER BY total_installs DESC, developer_id) AS INTEGER) AS seg_rank
FROM s
