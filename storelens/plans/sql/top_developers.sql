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
inst AS (
  SELECT snapshot, 'installs_' || scope AS list,
         CAST(row_number() OVER (PARTITION BY snapshot, scope ORDER BY total_installs DESC NULLS LAST, developer_id) AS INTEGER) AS rank,
         developer AS name, developer_id, app_count, total_installs, avg_score
  FROM dev QUALIFY rank <= 15
),
names AS (
  SELECT snapshot, 'apps_by_name' AS list, developer AS name, CAST(NULL AS VARCHAR) AS developer_id,
         count(*) AS app_count, CAST(sum(min_installs) AS BIGINT) AS total_installs, avg(score) AS avg_score
  FROM catalog WHERE developer IS NOT NULL GROUP BY snapshot, developer
),
by_name AS (
  SELECT snapshot, list, CAST(row_number() OVER (PARTITION BY snapshot ORDER BY app_count DESC, name) AS INTEGER) AS rank,
         name, developer_id, app_count, total_installs, avg_score
  FROM names QUALIFY rank <= 15
)
SELECT * FROM inst UNION ALL SELECT * FROM by_name
