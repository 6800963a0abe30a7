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
m AS (
  SELECT snapshot, scope, count(*) AS n_developers,
         count(*) FILTER (WHERE app_count = 1) AS eq1, count(*) FILTER (WHERE app_count >= 10) AS ge10,
         count(*) FILTER (WHERE app_count > 1) AS gt1, count(*) FILTER (WHERE app_count > 2) AS gt2,
         count(*) FILTER (WHERE app_count > 5) AS gt5, count(*) FILTER (WHERE app_count > 10) AS gt10,
         count(*) FILTER (WHERE app_count > 20) AS gt20, count(*) FILTER (WHERE app_count > 50) AS gt50,
         count(*) FILTER (WHERE app_count > 100) AS gt100
  FROM dev GROUP BY ALL
),
u AS (UNPIVOT m ON eq1, ge10, gt1, gt2, gt5, gt10, gt20, gt50, gt100 INTO NAME measure VALUE k)
SELECT snapshot, scope, measure, n_developers, 100.0 * k / n_developers AS pct FROM u
