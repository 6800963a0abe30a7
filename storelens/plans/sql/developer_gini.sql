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
v AS (SELECT snapshot, scope, CAST(total_installs AS DOUBLE) AS x FROM dev WHERE total_installs IS NOT NULL),
run AS (SELECT snapshot, scope, x, sum(x) OVER (PARTITION BY snapshot, scope ORDER BY x ROWS UNBOUNDED PRECEDING) AS c FROM v),
g AS (SELECT snapshot, scope, count(*) AS n, sum(c) AS sc, sum(x) AS t FROM run GROUP BY ALL)
SELECT gr.snapshot, gr.scope, coalesce(g.n, 0) AS n,
       CASE WHEN g.n IS NULL OR g.n = 0 OR g.t = 0 THEN 0.0 ELSE (g.n + 1 - 2 * g.sc / g.t) / g.n END AS gini
FROM groups gr LEFT JOIN g USING (snapshot, scope)
