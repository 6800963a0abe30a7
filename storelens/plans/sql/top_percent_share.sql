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
groups AS (SELECT DISTINCT snapshot, scope FROM dev),
v AS (SELECT snapshot, scope, total_installs AS x FROM dev WHERE total_installs IS NOT NULL),
r AS (SELECT snapshot, scope, x, row_number() OVER (PARTITION BY snapshot, scope ORDER BY x DESC) AS k,
             count(*) OVER (PARTITION BY snapshot, scope) AS n, sum(x) OVER (PARTITION BY snapshot, scope) AS t FROM v),
g AS (
  SELECT snapshot, scope, max(n) AS n, greatest(1, max(n) // 100) AS m,
         sum(x) FILTER (WHERE k <= greatest(1, n // 100)) AS top, max(t) AS t
  FROM r GROUP BY ALL
)
SELECT gr.snapshot, gr.scope, coalesce(g.n, 0) AS n, coalesce(g.m, 1) AS m,
       CASE WHEN g.t IS NULL OR g.t = 0 THEN 0.0 ELSE 100.0 * g.top / g.t END AS pct_top
FROM groups gr LEFT JOIN g USING (snapshot, scope)
